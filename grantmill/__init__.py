"""Spark jobs that turn bulk releases of granted patents into a research database."""

__version__ = "0.1.0"
