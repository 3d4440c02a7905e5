"""Load, validate and query a music store's dimensional warehouse with PySpark."""

__version__ = "0.2.0"
