"""Query plans over the retail layers, one function per report or table job.

Every public job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw extracts
(``raw_products.parquet`` and so on), and returns a DataFrame.  Jobs that write tables take
their output folder from the session's ``spark.checkpoint.dir``.
"""
