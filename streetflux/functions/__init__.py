"""Row-level Spark SQL expression builders.

Every function takes SQL expressions (usually column names) and returns one, ready for ``selectExpr``,
``where`` or ``functions.expr``. All expressions run in the JVM and are independent of the session time zone.
"""
