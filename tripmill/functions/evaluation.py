"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns in a single-row generator, for use in ``select``.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed
    field is re-parsed for every predicate on it. A generator blocks this predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
