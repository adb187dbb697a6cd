"""Approximate nearest-neighbour search over sets by Jaccard similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.hot_keys import HotKeys
from tripmill.sources.scratch import checkpointed

_HASHES_PER_BUCKET = 2

# Offsets of the MinHashes in an ordering. Pairwise differences are distinct, so two orderings share at most one hash.
_HASH_OFFSETS = (0, 1, 4, 10, 12, 17)


def find_best_matches(
    items: DataFrame,
    min_similarity: float,
    orderings: int = 48,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """For each ``owner``'s set of ``item`` values, return the best ``match`` found by Jaccard ``similarity``, if any.

    Also returns both set sizes as ``size`` and ``match_size``. Sizes and similarity are exact; the
    match is near-optimal with high probability, but this is not guaranteed.

    Uses an LSH forest (Bawa, Condie and Ganesan, 2005). Sets are sorted by their MinHash values in
    many different orderings, where the most similar sets tend to be adjacent, and adjacent sets are
    compared. The cost is linear in the number of sets, even when many of them are near-duplicates.
    More ``orderings`` improve recall. ``rows_per_task`` affects performance but not the result.
    """
    hashed = items.select("owner", F.xxhash64("item").alias("item")).distinct()
    minhashes = F.array(
        *(F.min(F.hash(F.lit(seed), "item")) for seed in range(orderings))
    )
    sets = checkpointed(
        hashed.groupBy("owner").agg(
            F.collect_list("item").alias("items"), minhashes.alias("hashes")
        )
    )
    sets_a, sets_b = (
        sets.select("owner", "items").toDF(side, f"{side}_items") for side in "ab"
    )
    pair_stats = (
        _find_candidate_pairs(sets, min_similarity, orderings, rows_per_task)
        .join(sets_a, "a")
        .join(sets_b, "b")
        .select(
            "a",
            "b",
            F.size("a_items").cast("bigint").alias("a_size"),
            F.size("b_items").cast("bigint").alias("b_size"),
            F.size(F.array_intersect("a_items", "b_items")).alias("common"),
        )
    )
    symmetric_pairs = F.stack(
        F.lit(2), "a", "a_size", "b", "b_size", "b", "b_size", "a", "a_size"
    )
    return (
        pair_stats.select(
            symmetric_pairs.alias("owner", "size", "match", "match_size"), "common"
        )
        .withColumn("similarity", F.expr("common / (size + match_size - common)"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("owner", "size")
        .agg(F.max(F.struct("similarity", "match", "match_size")).alias("best"))
        .select("owner", "size", "best.match", "best.match_size", "best.similarity")
    )


def _find_candidate_pairs(
    sets: DataFrame, min_similarity: float, orderings: int, rows_per_task: int
) -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` that are adjacent in some ordering and similar in size."""
    ordering = F.col("ordering")
    size = F.size("items").alias("size")
    signature = [
        F.col("hashes")[(ordering + offset) % orderings] for offset in _HASH_OFFSETS
    ]
    entries = sets.withColumn(
        "ordering", F.explode(F.sequence(F.lit(0), F.lit(orderings - 1)))
    ).select(
        F.xxhash64(ordering, *signature[:_HASHES_PER_BUCKET]).alias("bucket"),
        F.struct(
            *signature[_HASHES_PER_BUCKET:], F.hash(ordering, "owner"), "owner", size
        ).alias("entry"),
    )
    previous_entry = F.lag("entry").over(Window.partitionBy("bucket").orderBy("entry"))
    size_cols, owner_cols = (
        ("entry." + field, "before." + field) for field in ("size", "owner")
    )
    return (
        HotKeys(entries, "bucket", rows_per_task)
        .apply(
            entries,
            lambda regular_df: regular_df.withColumn("before", previous_entry),
            _pair_neighbours_by_range,
        )
        .dropna(subset="before")
        .filter(F.least(*size_cols) >= min_similarity * F.greatest(*size_cols))
        .select(F.least(*owner_cols).alias("a"), F.greatest(*owner_cols).alias("b"))
        .distinct()
    )


def _pair_neighbours_by_range(entries: DataFrame) -> DataFrame:
    """Pair each ``entry`` in a hot bucket with its predecessor (``before``), including across partition boundaries."""
    partitioned = checkpointed(
        entries.repartitionByRange("bucket", "entry").withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("bucket", "range").orderBy("entry")
    bucket_window = Window.partitionBy("bucket")
    local_pairs = partitioned.select(
        "bucket", "entry", F.lag("entry").over(partition_window).alias("before")
    )
    boundary_pairs = partitioned.groupBy("bucket", "range").agg(
        F.min("entry").alias("first"),
        F.lag(F.max("entry")).over(bucket_window.orderBy("range")),
    )
    return local_pairs.union(boundary_pairs.drop("range"))
