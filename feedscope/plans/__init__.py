"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame."""
