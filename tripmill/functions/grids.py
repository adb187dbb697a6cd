"""Square grid indexing. Cell sizes are powers of two, which avoids floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the grid column index for an x coordinate, or the row index for a y coordinate."""
    return F.floor(coordinate / cell_size)


def grid_index_range(a: Column, b: Column, cell_size: Column | float) -> Column:
    """Return all grid column or row indexes between two coordinates, inclusive."""
    return F.sequence(
        grid_index(F.least(a, b), cell_size), grid_index(F.greatest(a, b), cell_size)
    )


def cell_key(
    column_index: Column, row_index: Column, cell_size: Column | float
) -> Column:
    """Hash a cell's size and indexes into one join key, which joins faster than three columns."""
    return F.xxhash64(F.lit(cell_size), column_index, row_index)
