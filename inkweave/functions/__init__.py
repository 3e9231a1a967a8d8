"""Row-level expression builders based on Spark's built-in functions.

They take and return Spark SQL strings, so they can be nested in both SQL lambdas and `selectExpr`.
Wrap the result in `pyspark.sql.functions.expr` to get a `Column`.
"""
