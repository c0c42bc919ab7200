"""Kernels that run inside a task on one bounded batch of rows. Spark decides which rows a batch contains."""
