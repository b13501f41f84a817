"""Build, maintain and query a data warehouse with PySpark."""

__version__ = "0.1.0"
