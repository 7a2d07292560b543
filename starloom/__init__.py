"""starloom: a PySpark star-schema warehouse for HR and sales analytics.

Normalised employee, department, quota, customer, product and order tables are
loaded into nine dimensions and five facts, checked for key, reference and width
violations, written as Parquet, and browsed through attribute reports.  Around
the warehouse sit data-quality jobs, HR and sales analytics, incremental and
streaming ingest of orders, and a few models (forecast, segments,
recommendations).  Everything is expressed with the DataFrame API so Catalyst
and AQE plan the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
