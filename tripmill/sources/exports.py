"""File exports for consumers outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, sort_columns: Sequence[str] = ()) -> None:
    """Overwrite the folder at ``path`` with a single CSV file that includes a header.

    Intended for reports whose size is bounded by the geography, such as an inventory or a month of zone data.
    Only the write runs in a single task: unlike ``coalesce``, ``repartition`` preserves upstream parallelism.
    Quotes are escaped by doubling, per RFC 4180, and leading and trailing whitespace is preserved.
    """
    output_df = df.repartition(1)
    if sort_columns:
        output_df = output_df.sortWithinPartitions(*sort_columns)
    output_df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
