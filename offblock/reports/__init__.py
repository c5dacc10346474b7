"""Punctuality and data quality reports."""
