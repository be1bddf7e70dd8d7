"""Business queries and batch jobs, with one package per business area.

In each area, ``queries`` holds the entry points, which take ``(spark, data_dir)``. The other
modules expose the same logic as DataFrame transformations, for callers with other data sources.
Where a result can be expressed in SQL, the ``sql`` directory holds an independent DuckDB implementation.
"""
