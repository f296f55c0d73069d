"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a predicate pushdown barrier, so downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter through a projection by inlining the projected expression once per
    reference. It cannot push one through a generator, even one that always yields a single row.
    """
    return F.explode(F.array(expr))
