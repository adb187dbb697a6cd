"""String helpers shared by all feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def normalise_label(text: Column | str) -> Column:
    """Trim and uppercase a mode or status label."""
    return F.upper(F.trim(text))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))
