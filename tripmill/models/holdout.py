"""Train/test split shared by all models: the last delivered week is held out for testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_DAYS = 7


def get_first_test_day(trips: DataFrame) -> Column:
    """Return the first day of the test week, which ends on the latest ``file_date`` in ``trips``."""
    (latest_file_date,) = trips.agg(F.max("file_date").cast("string")).first()
    return F.date_sub(F.lit(latest_file_date).cast("date"), TEST_DAYS - 1)


def is_held_out(trips: DataFrame) -> Column:
    """Return whether the UTC date of a row's ``start_time`` falls in or after the test week."""
    return F.col("start_time").cast("date") >= get_first_test_day(trips)
