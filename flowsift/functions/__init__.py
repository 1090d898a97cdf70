"""Reusable row-level Spark SQL expression builders.

They take and return SQL fragments for `selectExpr`, `where` and `expr`. Most are applied to every
feature at once, and SQL strings need one JVM call where `Column` objects would need hundreds.
"""
