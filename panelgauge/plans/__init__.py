"""Named queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries are read-only. Tables and files are written by `panelgauge.jobs` and `panelgauge.streaming`.
"""
