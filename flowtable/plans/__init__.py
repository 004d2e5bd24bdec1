"""Ready-made jobs over named tables.

Every job is a function ``(spark, base_dir, ...) -> DataFrame`` that reads
``<base_dir>/<table>.parquet``.  Where a job's result can be stated in SQL, the SQL sits
beside it as a module constant, written for DuckDB over the same tables registered as
views under their names; the test suite compares the two.
"""
