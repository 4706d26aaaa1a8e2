"""Builders for scalar and aggregate Spark SQL expressions.

Each function takes and returns SQL expression strings, so calls can be nested and passed directly
to ``selectExpr``, ``where`` or ``expr``. All expressions are evaluated in the JVM.
"""
