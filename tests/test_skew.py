"""Tests that joins on a skewed agent ID are split across tasks, even with Spark's default session settings."""

import pytest
from pyspark.sql import functions as F

from tests.samples import DAY, create_feed_df, make_leg, route, trip, write_tables
from tripmill.plans import legs, quality, trips
from tripmill.session import changed_settings
from tripmill.sources.feeds import Feeds

# Simulate large inputs by lowering size thresholds to kilobytes and disabling automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 3000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> str:
    """Write tables where one agent ID has a third of the trips and weights, giving a million join pairs."""
    root = tmp_path_factory.mktemp("skewed")
    row_id = F.col("id")
    agent_id = F.when(row_id % 3 == 0, "shared").otherwise(row_id.cast("string"))
    # Spark detects skew by compressed size, so each row gets a synthetic, incompressible value.
    trip_template = trip(list_of_modes=["CAR"] * 2, links_info=[make_leg(route("A"))])
    templates = {
        "trips": (trip_template, "dominant_mode", F.sha2(row_id.cast("string"), 512)),
        "agent_weights": (
            {"file_date": DAY},
            "weight",
            F.concat(F.lit("2."), F.abs(F.xxhash64(row_id))),
        ),
    }
    for name, (row, column, value) in templates.items():
        replicated_df = create_feed_df(spark, name, [row]).withColumn(
            "id", F.explode(F.sequence(F.lit(1), F.lit(ROW_COUNT)))
        )
        skewed_df = replicated_df.withColumns(
            {"agent_id": agent_id, column: value}
        ).drop("id")
        skewed_df.repartition(8).write.parquet(f"{root}/{name}.parquet")
    return write_tables(
        root, geo_hierarchy=[{"geo_hierarchy_base_id": 1, "state": "1"}]
    )


def judged_weights(spark, root):
    return quality.validate_weights(Feeds(spark, root).read("agent_weights"))


@pytest.mark.parametrize(
    "query",
    [trips.monthly_trips, legs.exploded_trips, judged_weights],
    ids=lambda query: query.__name__,
)
def test_hot_agent_id_uses_skew_join_and_preserves_row_count(
    spark, skewed, capsys, query
):
    with changed_settings(spark, LARGE_DATA_CONF):
        result_df = query(spark, skewed)
        assert len(result_df.collect()) == ROW_COUNT
    result_df.explain()
    assert "SortMergeJoin(skew=true) [agent_id" in capsys.readouterr().out
