"""Ready-to-run jobs. Each takes a SparkSession and an extract directory and returns a DataFrame.

Jobs that persist output accept an optional directory, which defaults to a new one under
``spark.checkpoint.dir``. The ``*_sql`` modules contain plain DuckDB reference queries for the
deterministic results, which the tests compare with the job output.
"""
