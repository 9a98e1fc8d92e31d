"""Incremental star-schema loading and customer reporting on PySpark."""

__version__ = "0.1.0"
