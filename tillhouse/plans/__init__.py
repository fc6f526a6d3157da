"""Batch jobs.

Each module provides composable DataFrame transformations and ``run_*`` jobs that read their input tables from a data
directory. Monetary amounts are exact decimals internally and are cast to doubles in a job's final output.
"""
