"""Batch jobs and reports built on DataFrames and stored tables."""
