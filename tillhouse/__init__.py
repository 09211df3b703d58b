"""Tillhouse: a PySpark data lake with bronze, silver and gold layers for retail order lines."""

__version__ = "0.1.0"
