"""Column transformations written as Spark SQL expressions.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``aliased_columns``.
All expressions are evaluated in the JVM; the library uses no Python UDFs.
"""
