"""Jobs that export reports as single CSV files."""

import re

from pyspark.sql import SparkSession

from tripmill.jobs.indexes import get_or_build_index
from tripmill.operators.tasks import run_concurrently
from tripmill.plans.cells import BOUNDARY_LAYERS, enrich_cells
from tripmill.plans.stays import compute_daily_stay_metrics
from tripmill.sources.exports import export_csv
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.periods import checked_day, days_in_month


def checked_state(state: str) -> str:
    """Validate and return a state code, raising ``ValueError`` if it is invalid."""
    if not isinstance(state, str) or not re.fullmatch("[1-9]", state):
        raise ValueError(f"expected a state code from 1 to 9, got {state!r}")
    return state


def export_enriched_cells(
    spark: SparkSession, day: str, input_root: InputRoot, output_root: str
) -> None:
    """Export a cell inventory snapshot enriched with SA1 and suburb, overwriting its previous export."""
    feeds = Feeds(spark, input_root)
    days = [checked_day(day)]
    feeds.require_delivery("cell_lines", days)
    indexes = run_concurrently(
        spark,
        lambda layer: get_or_build_index(feeds, layer, output_root),
        BOUNDARY_LAYERS,
    )
    cells = enrich_cells(feeds.read_spread("cell_lines", days), *indexes)
    export_csv(cells, f"{output_root}/cells_enriched/day={day}")


def export_stay_metrics(
    spark: SparkSession, month: str, state: str, input_root: InputRoot, output_root: str
) -> None:
    """Export stay metrics by date and zone for one state and month, overwriting their previous export."""
    feeds = Feeds(spark, input_root)
    days = days_in_month(month)
    checked_state(state)
    feeds.require_delivery("stays", days)
    metrics = compute_daily_stay_metrics(
        feeds.read("stays", days), feeds.read("geo_hierarchy"), state
    )
    export_csv(
        metrics,
        f"{output_root}/stay_metrics/state={state}/month={month}",
        ["date", "home_sa2"],
    )
