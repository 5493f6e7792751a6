"""Row-level expressions as Spark SQL strings, for use with ``selectExpr``, ``where`` or ``F.expr``."""
