"""Builders for row-level Spark SQL expressions.

They take and return SQL strings so that they compose, and so that a projection of dozens of columns needs one JVM call
instead of thousands. Wrap the result in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""
