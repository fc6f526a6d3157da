"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a warehouse, and returns running queries. Checkpoints are
stored in the warehouse and writes are idempotent by batch ID, so a job can be stopped and restarted at any point
without losing or duplicating data. Each ``run_*`` job replays a stored table through one of these functions.
"""
