"""A month's reports, made from that month's deliveries alone and published together.

Each run writes a new edition, ``<output root>/monthly_reports/month=<YYYYMM>/edition=<number>/<report>/``,
and marks it as published after its last report. Readers take the latest published edition. So they never see
reports of two runs side by side, and a run that stops leaves the month as it was.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.jobs.intake import get_boundary_paths, ingest_boundaries
from tripmill.operators.tasks import run_concurrently
from tripmill.plans import demand, links, places, stays
from tripmill.sources.empty import create_empty_df
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.files import Files
from tripmill.sources.periods import checked_month, days_in_month
from tripmill.sources.scratch import create_scratch_dir

# Each report with the column whose total shows at a glance whether a month is plausible.
REPORTS = {
    demand.od_matrix_sa4: "weighted_trips",
    demand.leg_od_matrix_sa1: "weighted_legs",
    demand.hourly_departure_profile: "weighted_trips",
    links.link_volumes: "volume",
    links.link_congestion: "traversals",
    stays.commute_matrix: "workers",
    places.suburb_hourly_presence: "people",
}

_LAYERS = ("sa1_zones", "suburb_boundaries")
_PUBLISHED = "_PUBLISHED"
_TOTALS_SCHEMA = "period string, report string, row_count bigint, total bigint"


def publish_month(
    spark: SparkSession, month: str, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Publish all reports of one month's deliveries, and give the rows and total of each as stored.

    Unless they have a location of their own, outlines are those that ``boundaries_load`` has stored.
    """
    given = Feeds(spark, input_root).inputs
    editions = _version_files(spark, month, output_root)
    inputs = replace(
        given,
        locations={**get_boundary_paths(output_root), **given.locations},
        days=days_in_month(month),
    )
    numbers = (
        int(folder.partition("=")[2]) for folder in editions.matching("edition=*")
    )
    edition = f"edition={max(numbers, default=0) + 1:06d}"

    def write(report) -> None:
        report(spark, inputs).write.parquet(editions.path(edition, report.__name__))

    def totals(report) -> DataFrame:
        stored = read_published_report(spark, month, report.__name__, output_root)
        return stored.select(
            F.lit(month),
            F.lit(report.__name__),
            F.count("*"),
            F.zeroifnull(F.sum(REPORTS[report])),
        )

    run_concurrently(spark, write, REPORTS)
    editions.touch(edition, _PUBLISHED)
    return reduce(
        DataFrame.union,
        map(totals, REPORTS),
        create_empty_df(spark, StructType.fromDDL(_TOTALS_SCHEMA)),
    )


def read_published_report(
    spark: SparkSession, month: str, report: str, output_root: str
) -> DataFrame:
    """One report of a month's latest published edition."""
    editions = _version_files(spark, month, output_root)
    markers = editions.matching(f"edition=*/{_PUBLISHED}")
    if not markers:
        raise FileNotFoundError(f"no reports are published for {month}")
    return spark.read.parquet(editions.path(markers[-1].partition("/")[0], report))


def monthly_report_run(spark: SparkSession, root: InputRoot) -> DataFrame:
    """The rows and total of every delivered month's reports, as published to a scratch folder."""
    feeds = Feeds(spark, root)
    output_root = create_scratch_dir(spark, "monthly-reports")
    ingest_boundaries(feeds, output_root, _LAYERS)
    months = {day[:6] for name in ("trips", "stays") for day in feeds.deliveries(name)}
    totals = run_concurrently(
        spark, lambda month: publish_month(spark, month, root, output_root), months
    )
    return reduce(
        DataFrame.union,
        totals,
        create_empty_df(spark, StructType.fromDDL(_TOTALS_SCHEMA)),
    )


def _version_files(spark: SparkSession, month: str, output_root: str) -> Files:
    return Files(spark, f"{output_root}/monthly_reports/month={checked_month(month)}")
