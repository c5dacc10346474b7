"""Offblock: flight punctuality analytics and late-departure prediction on Apache Spark."""

__version__ = "0.1.0"
