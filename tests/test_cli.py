"""Test CLI argument validation and run one command of each type end to end."""

import pytest

from tests.comparing import assert_matches_sql
from tripmill import cli, commands
from tripmill.plans import stays_sql, trips_sql
from tripmill.streaming.stay_streams import StayMetricStream

ROOT_ARGS = "--input in --output out"


@pytest.mark.parametrize(
    "line",
    [
        "",
        f"no_such_job {ROOT_ARGS}",
        f"base_trips {ROOT_ARGS}",
        f"base_trips 202404 {ROOT_ARGS}",
        f"base_trips 20240230 {ROOT_ARGS}",
        f"base_trips 2024-04-01 {ROOT_ARGS}",
        f"base_trips 20240401 20240402 {ROOT_ARGS}",
        "base_trips 20240401 --output out",
        "monthly_trips 20240401 --output out",
        "monthly_trips 202413 --output out",
        f"stay_metrics 202404 {ROOT_ARGS}",
        f"stay_metrics 202404 NSW {ROOT_ARGS}",
        f"month_end_run {ROOT_ARGS}",
        f"weights_load --days yesterday {ROOT_ARGS}",
        f"commute_matrix --period 20240402-20240401 {ROOT_ARGS}",
        "commute_matrix --at no_such_input=in --output out",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2


def test_every_command_prints_help(capsys):
    names = [
        *commands.JOBS,
        *(job.name for job in commands.STREAMS),
        *(q.__name__ for q in commands.REPORTS),
    ]
    for arguments in ([], *([name] for name in names)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*arguments, "--help"])
        assert exc_info.value.code == 0
        assert ("--output" if arguments else "base_trips") in capsys.readouterr().out


def test_runs_job_stream_and_report_end_to_end(spark, delivered, awkward, tmp_path):
    path_args = ["--input", delivered, "--output", str(tmp_path)]
    for command in (
        ["base_trips", "20240406"],
        ["stream_stay_metrics"],
        ["commute_matrix"],
    ):
        cli.main([*command, *path_args], spark)
    base_trips_df = spark.read.parquet(f"{tmp_path}/base_trips/day=20240406")
    assert_matches_sql(
        base_trips_df, f"{trips_sql.BASE_TRIPS} AND file_date = '2024-04-06'", awkward
    )
    stay_metrics_df = StayMetricStream(spark, delivered, str(tmp_path)).table.read()
    assert_matches_sql(stay_metrics_df, stays_sql.HOME_ZONE_TOTALS, awkward)
    report_df = spark.read.parquet(f"{tmp_path}/reports/commute_matrix")
    assert_matches_sql(report_df, stays_sql.COMMUTE_MATRIX, awkward)


@pytest.mark.parametrize("period", ["202404", "20240401-20240407"])
def test_report_supports_period_filter_and_input_path_override(
    spark, delivered, awkward, tmp_path, period
):
    path_args = ["--at", f"stays={delivered}/stays", "--output", str(tmp_path)]
    cli.main(["commute_matrix", "--period", period, *path_args], spark)
    report_df = spark.read.parquet(f"{tmp_path}/reports/commute_matrix_{period}")
    assert_matches_sql(
        report_df, f"FROM ({stays_sql.COMMUTE_MATRIX}) WHERE period = '202404'", awkward
    )


def test_job_with_missing_input_exits_with_error_message(
    spark, delivered, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["base_trips", "20230101", "--input", delivered, "--output", str(tmp_path)],
            spark,
        )
    assert exc_info.value.code == 1
    assert "delivered for 20230101" in capsys.readouterr().err
