"""Batch jobs. Each takes `(spark, data_dir)`, applies operators to that directory's tables and returns a DataFrame.

Jobs that write tables, models or reports also take `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. `sql/` contains independent reference queries used to test their results.
"""
