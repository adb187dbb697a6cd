"""Radio cell inventory parsing, spatial enrichment and change tracking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import extract_day_from_path
from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.geometry import is_in_lon_lat_range
from tripmill.functions.numbers import parse_double
from tripmill.functions.text import empty_to_null, is_non_empty, normalise_label
from tripmill.operators.tasks import run_concurrently
from tripmill.operators.zone_index import ZoneIndex
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.schemas import INVENTORY_FIELDS

# Mobile country code and network code that prefix every cell global id.
CGI_PREFIX = "505-02-"

POSITION_COLUMNS = ("gda_94_longitude", "gda_94_latitude")
_STATE_COLUMNS = ("cell_status", *POSITION_COLUMNS)
_REGISTRY_COLUMNS = (*_STATE_COLUMNS, "site_name", "technology")

BOUNDARY_LAYERS = ("sa1_boundaries", "suburb_boundaries")

# Maps boundary file columns to their export names.
_BOUNDARY_COLUMN_ALIASES = {
    "sa1_main16": "sa1",
    "sa2_main16": "sa2",
    "sa2_name16": "sa2_name",
    "ste_code16": "state",
    "ste_name16": "state_name",
    "ssc_name16": "suburb_name",
    "ssc_code16": "suburb_code",
}


def parse_inventory(lines: DataFrame) -> DataFrame:
    """Parse each line into its 28 fields and add the snapshot ``file_date``, ``cgi`` and ``status``.

    ``status`` is ``ok`` or the first validation error. Empty and missing fields are null; nothing is trimmed.
    """
    fields = {
        name: empty_to_null(F.get("_fields", index))
        for index, name in enumerate(INVENTORY_FIELDS)
    }
    fields |= {name: parse_double(fields[name]) for name in POSITION_COLUMNS}
    parsed = lines.withColumn("_fields", F.split("raw_line", r"\|")).select(
        *lines.columns,
        evaluate_once(
            _count=F.size("_fields"),
            file_date=extract_day_from_path("source_path"),
            **fields,
        ),
    )
    cgi = F.concat(F.lit(CGI_PREFIX), "lac", F.lit("-"), "cell_id")
    status = (
        F.when(F.col("_count") != len(INVENTORY_FIELDS), "field_count")
        .when(F.col("file_date").isNull(), "no_date")
        .when(cgi.isNull(), "no_cgi")
        .when(is_in_lon_lat_range(*POSITION_COLUMNS), "ok")
        .otherwise("bad_position")
    )
    return parsed.select(
        *lines.columns,
        "file_date",
        cgi.alias("cgi"),
        status.alias("status"),
        *INVENTORY_FIELDS,
    )


def get_valid_cells(lines: DataFrame) -> DataFrame:
    """Return the parsed inventory records that pass validation."""
    return parse_inventory(lines).filter(F.col("status") == "ok")


def get_active_cells(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``cgi``, ``lon``, ``lat`` and ``extra_columns`` for the active cells in the latest snapshot."""
    latest_date = get_valid_cells(lines).select(F.max("file_date")).scalar()
    snapshot = get_valid_cells(
        lines.filter(extract_day_from_path("source_path") == latest_date)
    )
    active_cells = snapshot.filter(normalise_label("cell_status") == "ACTIVE")
    return active_cells.select("cgi", *POSITION_COLUMNS, *extra_columns).toDF(
        "cgi", "lon", "lat", *extra_columns
    )


def index_boundaries(layer: DataFrame) -> ZoneIndex:
    """Index ``sa1_boundaries`` or ``suburb_boundaries``, renaming columns to their export names."""
    fields = [
        F.col(name).alias(export_name)
        for name, export_name in _BOUNDARY_COLUMN_ALIASES.items()
        if name in layer.columns
    ]
    return ZoneIndex.build(layer.select(*fields, "geometry"), "geometry")


def enrich_cells(
    lines: DataFrame, sa1_index: ZoneIndex, suburb_index: ZoneIndex
) -> DataFrame:
    """Join each inventory record to every containing SA1 and suburb, dropping those unmatched in either layer."""
    attribute_columns = (
        "site_name",
        "cell_name",
        "cell_status",
        "lga_name",
        "sa3_code",
        "site_type",
    )
    cells = parse_inventory(lines).select(
        "cgi", *attribute_columns, *POSITION_COLUMNS, "file_date"
    )
    return suburb_index.join(
        sa1_index.join(cells, *POSITION_COLUMNS), *POSITION_COLUMNS
    )


def build_registry_entries(cells: DataFrame) -> DataFrame:
    """Convert valid records to registry rows, with the snapshot date as ``first_seen`` and ``last_seen``."""
    snapshot_date = F.col("file_date")
    return cells.select(
        "cgi",
        *_REGISTRY_COLUMNS,
        snapshot_date.alias("first_seen"),
        snapshot_date.alias("last_seen"),
    )


def merge_registry(entries: DataFrame) -> DataFrame:
    """Return the latest state of each cell, regardless of input order, batching or duplicates."""
    merged = entries.groupBy("cgi").agg(
        F.max(F.struct("last_seen", *_REGISTRY_COLUMNS)).alias("last"),
        F.min("first_seen").alias("first_seen"),
    )
    latest_date = entries.select(F.max("last_seen")).scalar()
    return merged.select(
        "cgi",
        *(f"last.{name}" for name in _REGISTRY_COLUMNS),
        "first_seen",
        "last.last_seen",
        (F.col("last.last_seen") == latest_date).alias("in_latest"),
    )


def build_snapshot_states(cells: DataFrame, snapshot_dates: Sequence[str]) -> DataFrame:
    """Build one history row per cell and snapshot, valid until the next snapshot. Dates must be ascending."""
    dates = F.lit(list(snapshot_dates)).cast("array<string>")
    next_date = F.get(dates, F.array_position(dates, F.col("file_date")).cast("int"))
    states = cells.groupBy("cgi", "file_date").agg(
        F.max(F.struct(*_STATE_COLUMNS)).alias("state")
    )
    return states.select(
        "cgi",
        F.col("file_date").alias("valid_from"),
        next_date.alias("valid_to"),
        "state.*",
    )


def merge_consecutive_states(states: DataFrame) -> DataFrame:
    """Merge each cell's contiguous history rows with equal state, recording the change type in ``opened_by``.

    A cell has at most one row per snapshot, which bounds the window partition size.
    """
    cell_window = Window.partitionBy("cgi").orderBy("valid_from")
    state = F.struct(*_STATE_COLUMNS)
    change_type = (
        F.when(F.lag("valid_from").over(cell_window).isNull(), "new")
        .when(F.lag("valid_to").over(cell_window) != F.col("valid_from"), "returned")
        .when(F.lag(state).over(cell_window) != state, "changed")
    )
    return (
        states.withColumn("opened_by", change_type)
        .withColumn("_run", F.count("opened_by").over(cell_window))
        .groupBy("cgi", "_run", *_STATE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("opened_by").alias("opened_by"),
        )
        .select("cgi", "valid_from", "valid_to", "opened_by", *_STATE_COLUMNS)
    )


def get_snapshot_statuses(cells: DataFrame) -> DataFrame:
    """Return the non-empty ``new_status`` per cell and snapshot, taking the maximum if records conflict."""
    cells_with_status = cells.withColumn(
        "new_status", normalise_label("cell_status")
    ).filter(is_non_empty("new_status"))
    return cells_with_status.groupBy("cgi", "file_date").agg(
        F.max("new_status").alias("new_status")
    )


def detect_status_changes(statuses: DataFrame) -> DataFrame:
    """Return each cell's initial status and subsequent changes, with the previous value as ``old_status``."""
    previous_status = F.lag("new_status").over(
        Window.partitionBy("cgi").orderBy("file_date")
    )
    return statuses.withColumn("old_status", previous_status).filter(
        "NOT old_status <=> new_status"
    )


def cells_enriched(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the cells from all snapshots, enriched with global id, SA1 and suburb.

    ``jobs.exports.export_enriched_cells`` exports a single snapshot of this result.
    """
    feeds = Feeds(spark, root)
    indexes = run_concurrently(
        spark, lambda layer: index_boundaries(feeds.read(layer)), BOUNDARY_LAYERS
    )
    return enrich_cells(feeds.read_spread("cell_lines"), *indexes)
