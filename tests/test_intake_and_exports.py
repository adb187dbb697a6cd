"""Tests for feed ingestion, quarantine of invalid records, and CSV exports."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    list_files_with_mtime,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.samples import arrow_table, write_raw_feeds, trip
from tripmill.jobs import exports, intake, stages
from tripmill.plans import cells_sql, quality, quality_sql, stays_sql, zones_sql
from tripmill.sources.feeds import Inputs, SchemaMismatch
from tripmill.sources.schemas import LAYERS, delivered_schema


def read_export(export_dir: Path) -> list[dict]:
    (csv_path,) = export_dir.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def query_as_strings(sql: str, root: str) -> list[dict]:
    rows = connect_duckdb(root).sql(sql).to_arrow_table().to_pylist()
    return [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]


def test_cell_export_writes_single_file_and_preserves_special_characters(
    spark, delivered, awkward, tmp_path
):
    for _ in range(2):
        exports.export_enriched_cells(spark, "20240406", delivered, str(tmp_path))
    exported = read_export(tmp_path / "cells_enriched/day=20240406")
    expected = query_as_strings(
        f"FROM ({cells_sql.ENRICHED_CELLS}) WHERE file_date = '20240406'", awkward
    )
    assert list(exported[0]) == list(expected[0])
    assert_same_rows(exported, expected)
    assert {' Mt "Bäld", East ', "Hill\\"} <= {row["site_name"] for row in exported}


@pytest.mark.parametrize("state", ["1", "2"])
def test_stay_export_is_sorted_and_filtered_by_month_and_state(
    spark, delivered, awkward, tmp_path, state
):
    for _ in range(2):
        exports.export_stay_metrics(spark, "202404", state, delivered, str(tmp_path))
    exported = read_export(tmp_path / f"stay_metrics/state={state}/month=202404")
    metrics_sql = stays_sql.STAY_METRICS.replace("'1%'", f"'{state}%'")
    expected = query_as_strings(
        f"FROM ({metrics_sql}) WHERE date LIKE '202404%'", awkward
    )
    for row in (*exported, *expected):
        row["mean_stay_duration"] = float(row["mean_stay_duration"] or "nan")
    assert_same_rows(exported, expected)
    sort_keys = [(row["date"], row["home_sa2"]) for row in exported]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_load_weights_writes_typed_table_and_quarantines_invalid_rows(
    spark, delivered, awkward, tmp_path
):
    intake.load_weights(spark, delivered, str(tmp_path))
    intake.load_weights(spark, delivered, str(tmp_path), ["20240406"])
    statuses_sql = f"FROM ({quality_sql.WEIGHT_STATUSES})"
    valid_df = spark.read.parquet(f"{tmp_path}/weights").drop("day")
    assert_matches_sql(valid_df, f"{statuses_sql} WHERE status = 'ok'", awkward)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/weights").drop("day")
    assert_matches_sql(quarantined_df, f"{statuses_sql} WHERE status <> 'ok'", awkward)


def test_every_cell_inventory_line_is_loaded_or_quarantined(
    spark, delivered, awkward, tmp_path
):
    intake.load_cell_inventory(spark, delivered, str(tmp_path))
    inventory_sql = f"FROM ({cells_sql.CELL_INVENTORY})"
    valid_df = spark.read.parquet(f"{tmp_path}/cell_inventory").drop("day")
    assert_matches_sql(
        valid_df,
        f"SELECT * EXCLUDE (status) {inventory_sql} WHERE status = 'ok'",
        awkward,
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/cell_lines")
    quarantined_df = quarantined_df.dropna(subset=["source_path", "raw_line"])
    expected_sql = f"SELECT file_date, status {inventory_sql} WHERE status <> 'ok'"
    assert_matches_sql(
        quarantined_df.select("file_date", "status"), expected_sql, awkward
    )


def test_valid_boundaries_are_stored_and_jobs_reuse_their_index(
    spark, delivered, awkward, tmp_path
):
    intake.load_boundaries(spark, delivered, str(tmp_path))
    actual = []
    for layer in LAYERS:
        valid_df = spark.read.parquet(f"{tmp_path}/boundaries/{layer}.parquet")
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{layer}")
        for df in (valid_df.withColumn("status", F.lit("ok")), quarantined_df):
            actual += [
                (layer, *row)
                for row in collect_sorted_tuples(df, df.columns[0], "status")
            ]
    expected = connect_duckdb(awkward).sql(
        f"SELECT layer, code, status FROM ({zones_sql.BOUNDARY_METRICS})"
    )
    assert_same_rows(actual, expected.fetchall())

    index_files = list_files_with_mtime(tmp_path / "zone_indexes")
    inputs = Inputs(
        locations={
            "cell_lines": f"{delivered}/cell_lines",
            **intake.get_boundary_paths(str(tmp_path)),
        }
    )
    exports.export_enriched_cells(spark, "20240406", inputs, str(tmp_path))
    expected_cells = query_as_strings(
        f"FROM ({cells_sql.ENRICHED_CELLS}) WHERE file_date = '20240406'", awkward
    )
    assert_same_rows(
        read_export(tmp_path / "cells_enriched/day=20240406"), expected_cells
    )
    assert list_files_with_mtime(tmp_path / "zone_indexes") == index_files


@pytest.mark.parametrize(
    ("check", "name", "faults", "sql"),
    [
        (
            intake.check_trips,
            "trips",
            quality.TRIP_ERROR_FLAGS,
            quality_sql.TRIP_ERROR_COUNTS,
        ),
        (
            intake.check_stays,
            "stays",
            quality.STAY_ERROR_FLAGS,
            quality_sql.STAY_ERROR_COUNTS,
        ),
    ],
    ids=["trips", "stays"],
)
def test_quarantine_matches_reported_error_counts(
    spark, delivered, awkward, tmp_path, check, name, faults, sql
):
    report_df = check(spark, delivered, str(tmp_path))
    assert_matches_sql(report_df, sql, awkward)
    totals = report_df.toArrow().to_pandas().sum(numeric_only=True)
    quarantined_rows = collect_dicts(
        spark.read.parquet(f"{tmp_path}/quarantine/{name}")
    )
    assert len(quarantined_rows) == totals["rows_read"] - totals["clean"]
    for error_flag in faults:
        assert (
            sum(error_flag in row["faults"] for row in quarantined_rows)
            == totals[error_flag]
            > 0
        )


def test_invalid_routes_are_quarantined_with_trip_key_and_leg_number(
    spark, delivered, awkward, tmp_path
):
    counts_sql = quality_sql.ROUTE_STATUS_COUNTS
    assert_matches_sql(
        intake.check_routes(spark, delivered, str(tmp_path)), counts_sql, awkward
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/routes")
    assert {"agent_id", "start_time", "leg_no", "route_taken", "status"} <= set(
        quarantined_df.columns
    )
    expected_sql = f"SELECT file_date, status, legs AS count FROM ({counts_sql}) WHERE status <> 'ok'"
    assert_matches_sql(
        quarantined_df.groupBy("file_date", "status").count(), expected_sql, awkward
    )


@pytest.mark.parametrize(
    "distance", [None, pa.array(["12"])], ids=["missing", "wrong type"]
)
def test_schema_mismatch_raises_before_writing_output(spark, tmp_path, distance):
    weights = [
        {
            "agent_id": "a",
            "weight": "1",
            "file_date": trip()["file_date"].replace(day=2),
        }
    ]
    feeds = write_raw_feeds(
        tmp_path / "in",
        trips=[trip()],
        agent_weights=weights,
        geo_hierarchy=[{"state": "1"}],
    )
    table = arrow_table(delivered_schema("trips"), [trip()]).drop_columns("distance")
    (tmp_path / "in/trips/20240402").mkdir()
    table = table if distance is None else table.append_column("distance", distance)
    pq.write_table(table, tmp_path / "in/trips/20240402/part-0")
    with pytest.raises(SchemaMismatch, match="20240402: distance is"):
        intake.check_trips(spark, feeds, f"{tmp_path}/out")
    with pytest.raises(SchemaMismatch, match="20240402: distance is"):
        stages.write_base_trips(spark, "20240402", feeds, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
