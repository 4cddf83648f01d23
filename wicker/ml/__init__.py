"""Learned jobs built on Spark aggregations and ``pyspark.ml``."""
