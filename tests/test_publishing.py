"""Tests for publishing monthly reports atomically and conforming deliveries to a common schema."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_sql,
    list_files_with_mtime,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.faults import Stopped
from tests.samples import (
    DAY,
    arrow_table,
    awkward_tables,
    write_raw_feeds,
    make_leg,
    trip,
    write_tables,
)
from tripmill.jobs import monthly_reports
from tripmill.jobs.conformed import load_mixed_deliveries
from tripmill.plans import stays, stays_sql
from tripmill.sources.feeds import Feeds, SchemaMismatch
from tripmill.sources.files import Files
from tripmill.sources.schemas import delivered_schema


def test_failed_run_publishes_nothing_and_rerun_updates_only_its_month(
    spark, tmp_path, monkeypatch
):
    def publish(month: str, *agents: str) -> list[tuple]:
        rows = [
            {
                "agent_id": agent,
                "home_sa2": "1",
                "work_sa2": "2",
                "w": "3",
                "file_date": DAY,
            }
            for agent in agents
        ]
        feeds = write_raw_feeds(tmp_path / "in", stays=rows)
        return collect_sorted_tuples(
            monthly_reports.publish_month(spark, month, feeds, str(tmp_path))
        )

    def simulate_failure(*_) -> None:
        raise Stopped

    monkeypatch.setattr(monthly_reports, "REPORTS", {stays.commute_matrix: "workers"})
    assert publish("202404", "a") == [("202404", "commute_matrix", 1, 3)]
    assert publish("202403") == [("202403", "commute_matrix", 0, 0)]
    march_files = list_files_with_mtime(tmp_path / "monthly_reports/month=202403")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Files, "touch", simulate_failure)
        publish("202404", "b")
    published_df = monthly_reports.read_published_report(
        spark, "202404", "commute_matrix", str(tmp_path)
    )
    assert collect_sorted_tuples(published_df, "workers") == [(3,)]
    assert publish("202404") == [("202404", "commute_matrix", 1, 6)]
    assert (
        list_files_with_mtime(tmp_path / "monthly_reports/month=202403") == march_files
    )


def test_every_month_with_trips_or_stays_is_published(spark, awkward, monkeypatch):
    monkeypatch.setattr(monthly_reports, "REPORTS", {stays.commute_matrix: "workers"})
    select_list = "period, 'commute_matrix' AS report, count(*) AS row_count, sum(workers)::BIGINT AS total"
    expected_sql = (
        f"SELECT {select_list} FROM ({stays_sql.COMMUTE_MATRIX}) GROUP BY ALL"
    )
    assert_matches_sql(
        monthly_reports.monthly_report_run(spark, awkward), expected_sql, awkward
    )


def test_conformed_output_is_readable_as_input_and_schema_mismatch_aborts_load(
    spark, tmp_path
):
    feeds = write_raw_feeds(
        tmp_path / "in",
        trips=[trip(links_info=[make_leg("1/R1"), make_leg(None), None])] * 2
        + [trip(file_date=DAY.replace(day=9))],
        stays=[
            {"home_sa2": sa2, "w": w, "file_date": DAY.replace(day=2)}
            for sa2, w in (("11", "7.9"), ("12", "-2"))
        ],
        geo_hierarchy=[{"geo_hierarchy_base_id": 1, "state": "1", "sa2": "11"}],
    )
    Path(feeds, "stays/20240403").mkdir()
    pq.write_table(
        arrow_table(delivered_schema("stays"), []).drop_columns("w"),
        f"{feeds}/stays/20240403/part",
    )
    with pytest.raises(SchemaMismatch, match="w is missing"):
        load_mixed_deliveries(spark, "20240401", "20240403", feeds, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

    summary_df = load_mixed_deliveries(
        spark, "20240401", "20240402", feeds, f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(summary_df) == [
        (DAY, 2, 1, 2, 2, 0, 0, 0),
        (DAY.replace(day=2), 0, 0, 0, 0, 2, 5, 1),
    ]
    conformed_df = Feeds(spark, f"{tmp_path}/out/conformed").read("trips")
    assert collect_dicts(conformed_df) == collect_dicts(
        Feeds(spark, feeds).read("trips", ["20240401"])
    )
