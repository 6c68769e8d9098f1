"""Structured Streaming versions of the landing, view and run-report jobs.

Every stream reads a folder of Parquet files as they arrive, keeps its
progress (and any aggregation state) in a checkpoint folder, and publishes
its result exactly once per micro-batch, so a stopped stream resumes where it
left off without losing or repeating rows.
"""
