"""Tests for the persisted pipeline from raw files to mapped legs: single stages, backfills and month-end runs."""

import shutil
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_sql,
    list_files_with_mtime,
    collect_sorted_tuples,
)
from tests.faults import Stopped
from tests.samples import DAYS, awkward_tables, write_raw_feeds, write_tables
from tripmill.jobs import catch_up, catch_up_sql, stages
from tripmill.plans import legs_sql, trips_sql
from tripmill.sources.feeds import Inputs
from tripmill.sources.folders import PeriodPartitionedTable, UnfinishedFolder

MARCH_DAYS = ("20240330", "20240331")
MONTHS = ["202403", "202404", "202410"]


@pytest.fixture(scope="module")
def march(spark, delivered, tmp_path_factory) -> Path:
    """Run each stage individually for March and return the output root."""
    root = tmp_path_factory.mktemp("march")
    output_root = str(root)
    for day in MARCH_DAYS:
        stages.write_base_trips(spark, day, delivered, output_root)
        stages.write_exploded_trips(spark, day, output_root)
        stages.write_exploded_legs(spark, day, output_root)
    stages.write_base_trips(spark, "20240406", delivered, output_root)
    stages.write_monthly_trips(spark, "202403", output_root)
    stages.write_retained_trips(spark, "202403", output_root)
    stages.write_monthly_legs(spark, "202403", output_root)
    stages.write_leg_points(spark, "202403", output_root)
    stages.write_legs_mapped_sa4(spark, "202403", delivered, output_root)
    stages.write_legs_mapped_sa1(spark, "202403", delivered, output_root)
    stages.write_combined_movements(spark, "202403", output_root)
    return root


@pytest.fixture
def store(march, tmp_path) -> Path:
    """Return a copy of the March tables that a test can safely modify."""
    return shutil.copytree(march, tmp_path / "store")


def changed_partitions(root: Path, files_before: set) -> set[str]:
    return {
        str(path.parent)
        for path, _ in list_files_with_mtime(root) ^ files_before
        if len(path.parts) > 2
    }


@pytest.mark.parametrize(
    ("stage", "sql"),
    [
        ("base_trips", trips_sql.BASE_TRIPS),
        ("exploded_trips", legs_sql.EXPLODED_TRIPS),
        ("exploded_legs", legs_sql.EXPLODED_LEGS),
    ],
    ids=["base_trips", "exploded_trips", "exploded_legs"],
)
def test_daily_partition_matches_reference_sql(spark, march, awkward, stage, sql):
    partition_df = spark.read.parquet(f"{march}/{stage}/day=20240331")
    assert_matches_sql(
        partition_df, f"SELECT * FROM ({sql}) WHERE file_date = '2024-03-31'", awkward
    )


MONTHLY_STAGES = {
    "monthly_trips": trips_sql.MONTHLY_TRIPS,
    "retained_trips": trips_sql.RETAINED_TRIPS,
    "monthly_legs": legs_sql.MONTHLY_LEGS,
    "leg_points": legs_sql.LEG_POINTS,
    "legs_mapped_sa4": legs_sql.LEGS_WITH_SA4,
    "legs_mapped_sa1": legs_sql.LEGS_WITH_SA1,
    "combined_movements": legs_sql.COMBINED_MOVEMENTS,
}


@pytest.mark.parametrize("stage", MONTHLY_STAGES)
def test_monthly_partition_matches_reference_sql(spark, march, awkward, stage):
    partition_df = spark.read.parquet(f"{march}/{stage}/month=202403").drop("uuid")
    assert_matches_sql(
        partition_df,
        f"SELECT * FROM ({MONTHLY_STAGES[stage]}) WHERE period = '202403'",
        awkward,
    )


def test_stage_rerun_overwrites_only_target_partition(spark, delivered, store):
    files_before = list_files_with_mtime(store)
    stages.write_base_trips(spark, MARCH_DAYS[0], delivered, str(store))
    stages.write_exploded_trips(spark, MARCH_DAYS[1], str(store))
    stages.write_leg_points(spark, "202403", str(store))
    overwritten = {
        "base_trips/day=20240330",
        "exploded_trips/day=20240331",
        "leg_points/month=202403",
    }
    assert changed_partitions(store, files_before) == overwritten
    assert len(list_files_with_mtime(store)) == len(files_before)


@pytest.mark.parametrize(
    ("write", "period"),
    [
        (stages.write_exploded_legs, MARCH_DAYS[0]),
        (stages.write_monthly_trips, "202403"),
        (stages.write_retained_trips, "202403"),
        (stages.write_monthly_legs, "202403"),
    ],
)
def test_write_once_stage_raises_on_existing_partition_without_writing(
    spark, store, write, period
):
    files_before = list_files_with_mtime(store)
    with pytest.raises(FileExistsError):
        write(spark, period, str(store))
    assert list_files_with_mtime(store) == files_before


def test_stage_raises_on_missing_or_incomplete_source_partition(
    spark, delivered, store
):
    with pytest.raises(FileNotFoundError):
        stages.write_base_trips(spark, "20240401", delivered, str(store))
    with pytest.raises(FileNotFoundError):
        stages.write_monthly_trips(spark, "202405", str(store))
    (store / "base_trips/day=20240407/_temporary").mkdir(parents=True)
    with pytest.raises(UnfinishedFolder):
        stages.write_monthly_trips(spark, "202404", str(store))


def test_month_end_reuses_partitions_written_by_individual_stages(
    spark, delivered, awkward, store
):
    files_before = list_files_with_mtime(store)
    report_df = catch_up.run_month_end(spark, ["202403"], delivered, str(store))
    assert list_files_with_mtime(store) == files_before
    assert_matches_sql(
        report_df,
        f"FROM ({catch_up_sql.STAGE_TOTALS}) WHERE period = '202403'",
        awkward,
    )


def test_hierarchy_change_triggers_rebuild_in_month_end_but_not_backfill(
    spark, delivered, store, tmp_path
):
    tables = awkward_tables()
    new_hierarchy = [
        {**tables["geo_hierarchy"][0], "state": "2"},
        *tables["geo_hierarchy"][1:],
    ]
    reference_root = write_tables(
        tmp_path / "redrawn", **tables | {"geo_hierarchy": new_hierarchy}
    )
    input_config = Inputs(
        delivered, {"geo_hierarchy": f"{reference_root}/geo_hierarchy.parquet"}
    )
    files_before = list_files_with_mtime(store)
    catch_up.backfill_base_trips(spark, *MARCH_DAYS, input_config, str(store))
    assert list_files_with_mtime(store) == files_before

    report_df = catch_up.run_month_end(spark, ["202403"], input_config, str(store))
    assert_matches_sql(
        report_df,
        f"FROM ({catch_up_sql.STAGE_TOTALS}) WHERE period = '202403'",
        reference_root,
    )
    assert {path.split("/")[0] for path in changed_partitions(store, files_before)} == {
        s.name for s in stages.STAGES
    }


def test_interrupted_month_end_rebuilds_only_unfinished_partitions(
    spark, delivered, awkward, store, monkeypatch
):
    original_mark = PeriodPartitionedTable._mark

    def fail_before_marker_write(
        table: PeriodPartitionedTable, period: str, stamp: str
    ) -> None:
        if "/monthly_legs/" in table.path(period):
            raise Stopped
        original_mark(table, period, stamp)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PeriodPartitionedTable, "_mark", fail_before_marker_write)
        catch_up.run_month_end(spark, MONTHS, delivered, str(store))
    files_before = list_files_with_mtime(store)

    report_df = catch_up.run_month_end(spark, MONTHS, delivered, str(store))
    assert changed_partitions(store, files_before) == {
        f"{stage}/month={month}"
        for stage in (
            "monthly_legs",
            "leg_points",
            "legs_mapped_sa4",
            "legs_mapped_sa1",
        )
        for month in MONTHS[1:]
    }
    assert_matches_sql(report_df, catch_up_sql.STAGE_TOTALS, awkward)


def test_backfill_rebuilds_only_days_with_late_data(spark, awkward, tmp_path):
    tables = awkward_tables()
    input_root = tmp_path / "in"
    output_root = tmp_path / "out"
    late_trips = [row for row in tables["trips"][:50] if row["file_date"] == DAYS[1]]
    other_trips = [
        row for row in tables["trips"][:50] if row["file_date"] != DAYS[1]
    ] + tables["trips"][50:]
    late_weights = [
        row for row in tables["agent_weights"] if row["file_date"] == DAYS[2]
    ]
    other_weights = [
        row for row in tables["agent_weights"] if row["file_date"] != DAYS[2]
    ]

    def run_backfill():
        return catch_up.backfill_base_trips(
            spark, "20240301", "20241031", str(input_root), str(output_root)
        )

    write_raw_feeds(
        input_root,
        trips=other_trips,
        agent_weights=other_weights,
        geo_hierarchy=tables["geo_hierarchy"],
    )
    assert (DAYS[2], 0, 0) in collect_sorted_tuples(
        run_backfill(), "file_date", "weights_read", "rows_written"
    )
    files_before = list_files_with_mtime(output_root)

    write_raw_feeds(input_root, trips=late_trips, agent_weights=late_weights)
    assert_matches_sql(run_backfill(), catch_up_sql.DAILY_BASE_TOTALS, awkward)
    assert changed_partitions(output_root, files_before) == {
        "base_trips/day=20240331",
        "base_trips/day=20240406",
    }


def test_backfill_clears_partition_when_updated_input_yields_no_rows(spark, tmp_path):
    tables = {
        name: awkward_tables()[name]
        for name in ("trips", "agent_weights", "geo_hierarchy")
    }
    input_root = write_tables(tmp_path / "in", **tables)
    output_root = str(tmp_path / "out")
    catch_up.backfill_base_trips(spark, "20240301", "20241031", input_root, output_root)

    weights = tables["agent_weights"]
    zeroed_weights = [
        {**row, "weight": "0"} if row["file_date"] == DAYS[0] else row
        for row in weights
    ]
    write_tables(tmp_path / "in", agent_weights=zeroed_weights)
    report_df = catch_up.backfill_base_trips(
        spark, "20240301", "20241031", input_root, output_root
    )
    assert (DAYS[0], 0) in collect_sorted_tuples(report_df, "file_date", "rows_written")
    assert_matches_sql(report_df, catch_up_sql.DAILY_BASE_TOTALS, input_root)
