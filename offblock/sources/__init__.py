"""Readers for raw sources and storage for derived tables."""
