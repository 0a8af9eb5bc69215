"""A marketing attribution and channel ROI warehouse on Apache Spark.

``functions`` holds column expressions, ``operators`` the DataFrame transformations built from them,
``sources`` the storage readers and writers, ``streaming`` the incrementally updated tables, and
``plans`` the end-to-end jobs that run on a folder of raw tables.
"""

__version__ = "0.1.0"
