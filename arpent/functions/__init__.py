"""Scalar SQL expression builders that use only Spark's built-in functions.

Each builder takes a SQL expression string, usually a column name, and returns another. Builders can therefore be
nested and used in `selectExpr`, `expr` and `spark.sql`, and a wide projection needs only a single JVM call.
The expressions never raise on any input value, regardless of the session's ANSI mode or time zone.
"""
