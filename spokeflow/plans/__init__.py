"""Named queries of the form ``query(spark, data_dir)`` over a directory of Parquet tables.

The input directory is never modified. A query that runs a write job gives it a new directory under
``spark.checkpoint.dir`` and returns the job's output. The ``*_sql`` modules define equivalent
DuckDB reference queries, and the tests compare the results.
"""
