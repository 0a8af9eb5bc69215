"""Predefined jobs. Each takes a SparkSession and a folder of raw tables and returns a DataFrame.

Jobs that write output also take ``target``, the output folder, which defaults to a new location in the
cluster's shared checkpoint folder. ``sql`` provides plain SQL equivalents of the jobs' results.
"""
