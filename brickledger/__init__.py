"""Spark jobs for a register of residential buildings: ingest, clean, validate, report and load."""

__version__ = "0.1.0"
