"""Jobs that run on a data directory: ``job(spark, data_dir, ...)`` returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, a DuckDB query of the same name
is stored alongside it, and the tests compare the two results.
"""
