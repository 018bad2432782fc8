"""Batch jobs and reports.

Each takes a SparkSession and a source path and returns a DataFrame. Jobs that write data also take
an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
