"""Tests that streaming jobs match the batch results regardless of file arrival order or interruptions."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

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
from tripmill.plans import cells_sql, stays_sql, trips_sql
from tripmill.streaming import traffic_streams_sql, trip_streams_sql
from tripmill.streaming.cell_streams import CellStatusStream
from tripmill.streaming.stay_streams import StayMetricStream
from tripmill.streaming.traffic_streams import (
    LegFlowStream,
    LinkSpeedStream,
    ZoneDepartureStream,
)
from tripmill.streaming.trip_streams import (
    BaseTripStream,
    JourneyStream,
    MonthlyTripStream,
)

# Maps each job to its streaming input feeds and the reference SQL for its output table.
CASES = {
    BaseTripStream: (("trips", "agent_weights"), trips_sql.BASE_TRIPS),
    MonthlyTripStream: (("trips",), trips_sql.MONTHLY_TRIPS),
    JourneyStream: (("trips",), trip_streams_sql.JOURNEYS),
    ZoneDepartureStream: (("trips",), traffic_streams_sql.HOURLY_DEPARTURES),
    LegFlowStream: (("trips",), traffic_streams_sql.LEG_ZONE_FLOWS),
    LinkSpeedStream: (("trips",), traffic_streams_sql.SLIDING_LINK_SPEEDS),
    StayMetricStream: (("stays",), stays_sql.HOME_ZONE_TOTALS),
    CellStatusStream: (("cell_lines",), cells_sql.CELL_STATUS_CHANGES),
}
INTERNAL_COLUMNS = ("row_key", "metres", "seconds")


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.name)
def test_stream_matches_batch_result_with_late_data_and_failures(
    spark, awkward, tmp_path, job
):
    """Each micro-batch contains rows from all days, so most rows are late and duplicates span batches."""
    streaming_feeds, sql = CASES[job]
    tables = awkward_tables()
    input_root = tmp_path / "in"
    job_args = (spark, str(input_root), f"{tmp_path}/out")
    write_raw_feeds(
        input_root,
        **{name: rows for name, rows in tables.items() if name not in streaming_feeds},
    )

    def write_input_batch(batch_index: int) -> None:
        write_raw_feeds(
            input_root,
            **{name: tables[name][batch_index::3] for name in streaming_feeds},
        )

    class FailBeforeCheckpointCommit(job):
        def store(self, batch_df, version):
            super().store(batch_df, version)
            raise Stopped

    write_input_batch(0)
    job(*job_args).catch_up()
    write_input_batch(1)
    with stopping_before_publishing("table", version=1):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(*job_args).catch_up()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailBeforeCheckpointCommit(*job_args).catch_up()
    write_input_batch(2)
    resumed_job = job(*job_args)
    assert_matches_sql(resumed_job.catch_up().drop(*INTERNAL_COLUMNS), sql, awkward)
    assert resumed_job.table.versions() == [0, 1, 2]


def test_late_trip_merges_two_journeys_across_midnight(spark, tmp_path):
    next_day = DAY + timedelta(1)
    old_trip = trip(
        start_time=at("08:00", DAY - timedelta(9)),
        end_time=at("09:00", DAY - timedelta(9)),
    )
    evening = trip(start_time=at("23:00"), end_time=at("23:40"))
    night = trip(start_time=at("01:00", next_day), end_time=at("01:20", next_day))
    job = JourneyStream(
        spark,
        write_raw_feeds(tmp_path / "in", trips=[old_trip, evening, night]),
        str(tmp_path),
    )
    assert job.catch_up().count() == 3
    partition_before = job.table.partitions()["2024-03-23"]

    connecting_trip = trip(
        start_time=at("00:10", next_day), end_time=at("00:30", next_day)
    )
    write_raw_feeds(tmp_path / "in", trips=[connecting_trip, evening])
    assert collect_sorted_tuples(job.catch_up())[1:] == [
        ("a", at("23:00"), at("01:20", next_day), 3)
    ]
    assert job.table.partitions()["2024-03-23"] == partition_before


def test_very_late_trip_rewrites_only_affected_journey_partitions(spark, tmp_path):
    def make_trip(agent_id: str, start_offset: int, end_offset: int) -> dict:
        start = at("08:00", DAY + timedelta(start_offset))
        end = at("09:00", DAY + timedelta(end_offset))
        return trip(agent_id=agent_id, start_time=start, end_time=end)

    initial_trips = [
        *(make_trip("a", offset, offset) for offset in range(6)),
        make_trip("b", -40, 3),
    ]
    job = JourneyStream(
        spark, write_raw_feeds(tmp_path / "in", trips=initial_trips), str(tmp_path)
    )
    job.catch_up()
    partitions_before = job.table.partitions()

    write_raw_feeds(
        tmp_path / "in", trips=[make_trip("a", -8000, -8000), make_trip("b", -30, -30)]
    )
    assert collect_sorted_tuples(job.catch_up(), "agent_id", "trip_count") == [
        ("a", 1)
    ] * 7 + [("b", 2)]
    changed_days = {
        day
        for day, paths in job.table.partitions().items()
        if paths != partitions_before.get(day)
    }
    assert changed_days == {str(DAY + timedelta(offset)) for offset in (-8000, 3)}


def test_in_order_snapshots_only_append_events(spark, tmp_path):
    status_by_day = {
        "20240401": "planned",
        "20240408": "",
        "20240415": " Planned ",
        "20240422": "ACTIVE",
    }
    lines = [
        make_inventory_line(day, cell_status=status)
        for day, status in status_by_day.items()
    ]
    input_root = write_raw_feeds(tmp_path / "in", cell_lines=lines)
    for index, file in enumerate(sorted((tmp_path / "in").glob("*/*/part-*"))):
        os.utime(file, (1e9 + index, 1e9 + index))
    job = CellStatusStream(spark, input_root, str(tmp_path), files_per_batch=1)
    events = collect_sorted_tuples(
        job.catch_up(), "file_date", "old_status", "new_status"
    )
    assert events == [("20240401", None, "PLANNED"), ("20240422", "PLANNED", "ACTIVE")]
    assert job.table.versions() == [0, 1, 2, 3]
    assert (
        job.table.partitions()["20240401"] == job.table.partitions(before=1)["20240401"]
    )


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    job = JourneyStream(
        spark, write_raw_feeds(tmp_path / "in", trips=[trip()]), str(tmp_path)
    )
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
        write_raw_feeds(
            tmp_path / "copied",
            trips=[trip(agent_id="b", file_date=DAY + timedelta(9))],
        )
        (partition_dir,) = (tmp_path / "copied/trips").iterdir()
        os.utime(next(partition_dir.iterdir()), (1e9, 1e9))
        partition_dir.rename(tmp_path / "in/trips" / partition_dir.name)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.table.read(), "agent_id") == [("a",), ("b",)]
