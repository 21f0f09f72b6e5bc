"""Musterbook uses Spark to transform raw cadet corps records into a star schema and build reports on it."""

__version__ = "0.1.0"
