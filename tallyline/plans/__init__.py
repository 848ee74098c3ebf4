"""Batch analyses and jobs, grouped by domain.

An analysis is a function from DataFrames to a DataFrame. Its ``query_*`` wrapper takes a
SparkSession and a directory of input tables instead, and is the entry point used by the CLI.
"""
