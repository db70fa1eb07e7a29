"""End-to-end jobs. Each takes ``(spark, root)``, where ``root`` is a folder of input tables
stored as ``<root>/<table>.parquet``, and returns one DataFrame.

The input tables are the landing area as a loader receives it: rows of result and cashflow
files with their file path, time and position, metadata CSV lines, the landing listing, the
load history and the host's usage logs.
"""
