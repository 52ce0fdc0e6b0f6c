"""Runnable jobs: each function takes a SparkSession and the folder holding
the raw tables (``{root}/{table}.parquet``) and returns a DataFrame.

Parameters (days, windows, cutoffs) are keyword arguments with defaults.
"""
