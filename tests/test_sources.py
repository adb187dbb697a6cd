"""Tests for reading raw and consolidated feeds, versioned tables and the checkpoint directory."""

from datetime import timedelta, timezone
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.samples import (
    DAY,
    arrow_table,
    at,
    write_raw_feeds,
    create_df,
    make_leg,
    trip,
)
from tripmill.functions.clock import extract_day_from_path
from tripmill.sources import periods, versioned
from tripmill.sources.feeds import Feeds, Inputs, SchemaMismatch
from tripmill.sources.schemas import SCHEMAS, delivered_schema
from tripmill.sources.scratch import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from tripmill.sources.versioned import VersionedTable
from tripmill.streaming.traffic_streams import ZoneDepartureStream


@pytest.mark.parametrize("name", SCHEMAS)
def test_raw_files_match_consolidated_table(spark, delivered, awkward, name):
    def read_normalised(root: str):
        df = Feeds(spark, root).read(name)
        assert df.schema.simpleString() == SCHEMAS[name].simpleString()
        if name == "cell_lines":
            return collect_dicts(
                df.withColumn("source_path", extract_day_from_path("source_path"))
            )
        return collect_dicts(df.replace("", None) if name == "agent_weights" else df)

    assert_same_rows(read_normalised(delivered), read_normalised(awkward))


@pytest.mark.parametrize("name", ["trips", "agent_weights", "stays", "cell_lines"])
def test_both_layouts_select_the_same_days(spark, delivered, awkward, name):
    days = ["20240331", "20240406", "20240505"]
    raw_reader = Feeds(spark, delivered)
    table_reader = Feeds(spark, awkward)
    assert (
        list(raw_reader.deliveries(name, days))
        == list(table_reader.deliveries(name, days))
        == days[:2]
    )
    assert (
        0 < raw_reader.read(name, days).count() == table_reader.read(name, days).count()
    )
    assert (
        raw_reader.read(name, days[2:]).count()
        == table_reader.read(name, days[2:]).count()
        == 0
    )


def test_digits_in_root_path_are_not_parsed_as_file_date(spark, tmp_path):
    root = write_raw_feeds(tmp_path / "release-19991231", trips=[trip()])
    assert collect_sorted_tuples(Feeds(spark, root).read("trips"), "file_date") == [
        (DAY,)
    ]


def test_column_naming_can_vary_across_and_within_days(spark, tmp_path):
    endpoints = {"startLon": 1.0, "startLat": 2.0, "endLon": 3.0, "endLat": 4.0}
    row = {
        "agentId": "a",
        "startGeoUnitId": 1,
        "endGeoUnitId": 2,
        "startTime": at("08:00").replace(tzinfo=timezone.utc),
        "endTime": at("08:30").replace(tzinfo=timezone.utc),
        "distance": 5.0,
        "listOfModes": ["CAR"],
        "listOfLinks": ["R1"],
        "linksInfo": [{"mode": "CAR", "routeTaken": "1/R1", "unused": 0, **endpoints}],
        "dominantMode": "CAR",
    }
    for day in ("20240401", "20240402", "20240404"):
        (tmp_path / "trips" / day).mkdir(parents=True)
    for day, as_int96 in (("20240401", True), ("20240402", False)):
        path = tmp_path / "trips" / day / "part-0"
        pq.write_table(
            pa.Table.from_pylist([row]), path, use_deprecated_int96_timestamps=as_int96
        )
    arrays = {
        "list_of_modes": ["CAR"],
        "list_of_links": ["R1"],
        "links_info": [make_leg("1/R1", "CAR", (1, 2), (3, 4))],
    }
    expected = [
        trip(distance=5.0, dominant_mode="CAR", file_date=DAY + timedelta(n), **arrays)
        for n in (0, 1, 1, 2)
    ]
    root = write_raw_feeds(
        tmp_path,
        trips=expected[2:],
        geo_hierarchy=[{"geo_hierarchy_base_id": 1, "sa4": "101"}],
    )

    assert_same_rows(
        collect_dicts(Feeds(spark, root).read("trips")),
        arrow_table(SCHEMAS["trips"], expected).to_pylist(),
    )
    departures_df = ZoneDepartureStream(spark, root, f"{tmp_path}/out").catch_up()
    assert collect_sorted_tuples(
        departures_df, "window_start", "origin_sa4", "trip_count"
    ) == [(at("08:00"), "101", 4)]


def test_numeric_columns_are_cast_to_string_and_missing_column_raises(spark, tmp_path):
    def write_stays(day: str, *dropped: str, **overrides: pa.Array) -> None:
        stays = arrow_table(
            delivered_schema("stays"), [{"agent_id": day}]
        ).drop_columns([*dropped, *overrides])
        (tmp_path / "stays" / day).mkdir(parents=True)
        pq.write_table(
            pa.table(dict(zip(stays.column_names, stays)) | overrides),
            tmp_path / "stays" / day / "part",
        )

    write_stays(
        "20240401",
        w=pa.array([12], pa.int32()),
        home_sa2=pa.array([101021007]),
        work_sa2=pa.array([101021008.0]),
    )
    write_stays(
        "20240402",
        w=pa.array([12.5]),
        home_sa2=pa.array(["007"]),
        stay_dur_mins=pa.array([9], pa.int16()),
    )
    write_stays("20240403", "coords")
    reader = Feeds(spark, str(tmp_path))
    actual = collect_sorted_tuples(
        reader.read("stays", ["20240401", "20240402"]),
        "w",
        "home_sa2",
        "work_sa2",
        "stay_dur_mins",
    )
    assert actual == [("12", "101021007", "101021008", None), ("12.5", "007", None, 9)]
    with pytest.raises(SchemaMismatch, match="20240403: coords is missing"):
        reader.read("stays")
    with pytest.raises(SchemaMismatch, match="w is int"):
        reader.stream("stays")


def test_input_config_overrides_feed_path_and_filters_days(spark, delivered, tmp_path):
    write_raw_feeds(tmp_path, trips=[trip(), trip(file_date=DAY - timedelta(1))])
    trips_path = (tmp_path / "trips").rename(tmp_path / "feed of 19991231")
    reader = Feeds(
        spark,
        Inputs(delivered, {"trips": str(trips_path)}, periods.days_in_month("202404")),
    )
    assert collect_sorted_tuples(reader.read("trips"), "file_date") == [(DAY,)]
    assert {path.split("/")[-2] for path in reader.read("stays").inputFiles()} == {
        "20240406",
        "20240407",
    }
    assert list(reader.deliveries("stays", ["20240331", "20240406"])) == ["20240406"]


def test_missing_feed_raises_instead_of_returning_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Feeds(spark, str(tmp_path)).read("trips")


def test_date_ranges_handle_leap_years_and_reject_reversed_bounds():
    assert periods.days_between("20240228", "20240301") == [
        "20240228",
        "20240229",
        "20240301",
    ]
    assert len(periods.days_in_month("202302")) == 28
    with pytest.raises(ValueError, match="before"):
        periods.days_between("20240302", "20240301")


def test_versioned_table_overwrites_partitions_idempotently(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, "key string, amount int", list(rows))

    table = VersionedTable(spark, str(tmp_path), F.col("key"))
    table.append(0, make_df(("a", 1), ("b", 2), (None, 3)))
    table.append(1, make_df(("a", 4)))
    for batch_df in (make_df(("b", 5)), make_df(("b", 6), ("c", 7))):
        commit = table.replace(2, batch_df, ["b", "none"])
        assert (collect_sorted_tuples(commit.rows), commit.partitions) == (
            [("b", 5)],
            ["b"],
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 4), ("b", 5)]
    assert collect_sorted_tuples(table.stored(commit.rows.schema, ["b"], before=2)) == [
        ("b", 2)
    ]
    assert table.unused_folders() == []
    assert [
        folder.rpartition("=")[2] for folder in table.unused_folders(versions_kept=1)
    ] == ["b", "none"]
    with pytest.raises(ValueError, match="already past"):
        table.append(0, make_df())


def test_repeated_appends_are_compacted_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_FOLDERS_PER_MERGE", 3)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(20):
        assert table.next_version() == version
        commit = table.append(
            version, spark.range(version, version + 1, numPartitions=1)
        )
        assert len(table.partitions()["all"]) <= 6
    assert (
        collect_sorted_tuples(commit.rows) == [(19,)]
        and len(table.partitions()["all"]) == 4
    )
    assert sorted(collect_sorted_tuples(table.read())) == [
        (version,) for version in range(20)
    ]


def test_cluster_requires_configured_checkpoint_dir():
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    get_checkpoint_dir(
        SimpleNamespace(sparkContext=sc, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    )
    sc.setCheckpointDir.assert_called_once_with("hdfs:///shared")
