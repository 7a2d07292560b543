"""The jobs: warehouse loads, reports, checks and analytics.

Each module offers builders over ``starloom.sources.Sources`` and, for every
job, a function ``(spark, source_root) -> DataFrame``.
"""
