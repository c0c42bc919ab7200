"""Streaming jobs. Each takes `(spark, data_dir, output_dir)` and returns the table that it maintains.

By default, a job processes all available files and stops. When restarted with the same `output_dir`,
it resumes from its checkpoint. With a `Pace` that sets a trigger interval, it runs until stopped.
"""
