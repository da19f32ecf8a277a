"""Scalar and aggregate expressions as Spark SQL strings for `selectExpr`, `where` and `expr`.

Tables here have dozens of columns. A SQL string needs one Py4J call per column, whereas the same
expression built from `Column` objects needs several calls per operator.
"""
