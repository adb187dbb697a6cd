"""Content-based deduplication of rows delivered more than once, within or across file dates."""

from pyspark.sql import Column, DataFrame

from tripmill.functions.fingerprint import fingerprint

CONTENT_KEY = "content_key"


def with_content_key(df: DataFrame) -> DataFrame:
    """Add a fingerprint of all columns except ``file_date``, unless one is already present.

    Computing it right after the scan lets Catalyst prune the wide columns before any shuffle.
    """
    if CONTENT_KEY in df.columns:
        return df
    content_cols = (name for name in df.columns if name != "file_date")
    return df.withColumn(CONTENT_KEY, fingerprint(df, content_cols))


def deduplicate_by_content(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, deduplicating on those columns and the content key.

    Rows that differ only in an unselected content column remain separate. Partial aggregation removes
    duplicates before the shuffle, so even a row repeated billions of times does not become a hot key.
    """
    return (
        with_content_key(df).select(CONTENT_KEY, *columns).distinct().drop(CONTENT_KEY)
    )
