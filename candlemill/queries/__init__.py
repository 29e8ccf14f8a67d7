"""Named queries that run the operators and jobs on a data directory with default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate job output is written
to a new workspace under ``spark.checkpoint.dir``. The companion ``<module>_sql`` modules define
equivalent DuckDB SQL, used as the reference in tests.
"""
