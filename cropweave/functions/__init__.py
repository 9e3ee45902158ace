"""Column expressions for pixels, tiles, geometry, map projections and text.

Most helpers take and return SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. The
expressions can have hundreds of nodes; strings stay close to mathematical notation and need only
one JVM call. Helpers in :mod:`.algebra` and :mod:`.runs` build whole tiles using NumPy on Arrow
batches.
"""
