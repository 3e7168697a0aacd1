"""Column-expression building blocks shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions run inside whole-stage code generation.
"""
