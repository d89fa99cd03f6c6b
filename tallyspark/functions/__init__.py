"""Scalar ``Column`` expressions: JSON paths, times, text cleaning, URLs and money rules.

Every function returns a native Spark expression, so it stays inside whole-stage code generation; none
is a Python UDF.
"""
