"""Build, maintain and query dimensional warehouses with Spark DataFrames."""

__version__ = "0.1.0"
