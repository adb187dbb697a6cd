"""Tests for upserts with out-of-order batches, replayed batches and failure recovery."""

from datetime import timedelta

import pytest

from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.faults import Stopped, stopping_before_publishing
from tests.samples import (
    DAY,
    at,
    awkward_tables,
    write_raw_feeds,
    make_inventory_line,
    trip,
)
from tripmill.jobs import upserts, visitors
from tripmill.jobs.visitors_sql import EXACT_VISITORS
from tripmill.plans import cells_sql, trips_sql

OUT_OF_ORDER_BATCHES = (
    ["20240407", "20241006"],
    ["20240330"],
    ["20240331", "20240406", "20240407"],
)


def test_trip_upsert_handles_out_of_order_batches_after_failure(
    spark, delivered, awkward, tmp_path
):
    output_root = str(tmp_path)
    upserts.merge_trips(spark, delivered, output_root, ["20240406"])
    with stopping_before_publishing("current_trips", version=1), pytest.raises(Stopped):
        upserts.merge_trips(spark, delivered, output_root)
    for days in OUT_OF_ORDER_BATCHES:
        upserts.merge_trips(spark, delivered, output_root, days)
    assert_matches_sql(
        upserts.current_trip_table(spark, output_root).read(),
        trips_sql.CURRENT_TRIPS,
        awkward,
    )
    quarantined_df = spark.read.parquet(
        f"{output_root}/quarantine/unidentified_trips"
    ).drop("day")
    assert_matches_sql(
        quarantined_df,
        "FROM trips WHERE agent_id IS NULL OR start_time IS NULL",
        awkward,
    )


def test_updated_trip_rewrites_only_its_travel_date_partition(spark, tmp_path):
    next_day = DAY + timedelta(1)
    output_root = f"{tmp_path}/out"
    initial_trips = [
        trip(distance=1.0),
        trip(start_time=at("09:00", next_day), distance=2.0),
    ]
    upserts.merge_trips(
        spark, write_raw_feeds(tmp_path / "in", trips=initial_trips), output_root
    )
    table = upserts.current_trip_table(spark, output_root)
    partitions_before = table.partitions()

    input_root = write_raw_feeds(
        tmp_path / "in", trips=[trip(distance=None, file_date=next_day)]
    )
    upserts.merge_trips(spark, input_root, output_root, ["20240402"])
    assert [
        day
        for day, paths in table.partitions().items()
        if paths != partitions_before[day]
    ] == [str(DAY)]
    rows = collect_sorted_tuples(
        table.read(), "travel_date", "distance", "first_delivered", "last_delivered"
    )
    assert rows == [(DAY, None, DAY, next_day), (next_day, 2.0, DAY, DAY)]


def test_cell_registry_handles_out_of_order_snapshots_after_failure(
    spark, delivered, awkward, tmp_path
):
    output_root = str(tmp_path)
    registry = upserts.cell_registry_table(spark, output_root)
    upserts.merge_cell_registry(spark, delivered, output_root, ["20240406"])
    rows_before = collect_sorted_tuples(registry.read())
    with stopping_before_publishing("cell_registry", version=1), pytest.raises(Stopped):
        upserts.merge_cell_registry(spark, delivered, output_root)
    assert collect_sorted_tuples(registry.read()) == rows_before
    for days in OUT_OF_ORDER_BATCHES:
        upserts.merge_cell_registry(spark, delivered, output_root, days)
    assert_matches_sql(registry.read(), cells_sql.CELL_REGISTRY, awkward)


def test_cell_history_loads_snapshots_incrementally(
    spark, delivered, awkward, tmp_path
):
    output_root = str(tmp_path)
    for days in (
        ["20240330"],
        ["20240331"],
        ["20240331"],
        ["20240406", "20240407"],
        None,
        None,
    ):
        upserts.extend_cell_history(spark, delivered, output_root, days)
    history = upserts.cell_history_table(spark, output_root)
    assert history.versions() == [0, 1, 2, 3]
    assert_matches_sql(history.read(), cells_sql.CELL_HISTORY, awkward)


def test_cell_history_matches_full_rebuild_with_late_or_split_snapshots(
    spark, awkward, tmp_path
):
    lines = awkward_tables()["cell_lines"]
    output_root = f"{tmp_path}/out"

    def assign_batch(line_index: int) -> int:
        path = lines[line_index]["source_path"]
        return (
            1
            if "20241006" in path and line_index % 2
            else 2 if "20240331" in path else 0
        )

    for batch_index in range(3):
        batch_lines = [
            line
            for line_index, line in enumerate(lines)
            if assign_batch(line_index) == batch_index
        ]
        upserts.extend_cell_history(
            spark, write_raw_feeds(tmp_path / "in", cell_lines=batch_lines), output_root
        )
    assert_matches_sql(
        upserts.cell_history_table(spark, output_root).read(),
        cells_sql.CELL_HISTORY,
        awkward,
    )


def test_cell_history_rejects_older_snapshot_when_later_files_are_missing(
    spark, delivered, tmp_path
):
    upserts.extend_cell_history(spark, delivered, str(tmp_path), ["20240406"])
    older_snapshot_root = write_raw_feeds(
        tmp_path / "in", cell_lines=[make_inventory_line("20240330")]
    )
    with pytest.raises(FileNotFoundError, match="older"):
        upserts.extend_cell_history(spark, older_snapshot_root, str(tmp_path))


def test_visitor_sketches_merge_across_runs(spark, delivered, awkward, tmp_path):
    for days in OUT_OF_ORDER_BATCHES:
        report_df = visitors.sketch_zone_visitors(spark, delivered, str(tmp_path), days)
    assert_matches_sql(report_df, EXACT_VISITORS, awkward)
