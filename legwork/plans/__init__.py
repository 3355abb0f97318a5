"""Ready-to-run jobs and reports.

Each takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
