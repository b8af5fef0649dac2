"""Structured Streaming jobs and incremental maintenance of the mart.

Every job keeps its progress in a checkpoint (or commit log) under a work
folder inside the shared ``spark.checkpoint.dir``, writes with idempotent sinks,
and can be stopped and restarted at any point without losing or repeating
rows.
"""
