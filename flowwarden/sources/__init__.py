"""Readers and writers: input tables, CSV captures, the model store and job outputs."""
