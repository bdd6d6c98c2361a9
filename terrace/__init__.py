"""Terrace: Spark jobs that process landed records through raw, clean and report layers."""

__version__ = "0.1.0"
