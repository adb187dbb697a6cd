"""Schema definitions for all input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _build_string_struct(*field_names: str) -> StructType:
    return _build_struct(**dict.fromkeys(field_names, StringType()))


LEG_SCHEMA = _build_struct(
    route_taken=StringType(),
    mode=StringType(),
    start_lon=DoubleType(),
    start_lat=DoubleType(),
    end_lon=DoubleType(),
    end_lat=DoubleType(),
)

SCHEMAS = {
    "trips": _build_struct(
        start_geo_unit_id=LongType(),
        end_geo_unit_id=LongType(),
        start_time=TimestampNTZType(),
        end_time=TimestampNTZType(),
        agent_id=StringType(),
        distance=DoubleType(),
        list_of_modes=ArrayType(StringType()),
        list_of_links=ArrayType(StringType()),
        links_info=ArrayType(LEG_SCHEMA),
        dominant_mode=StringType(),
        file_date=DateType(),
    ),
    "agent_weights": _build_struct(
        agent_id=StringType(), weight=StringType(), file_date=DateType()
    ),
    "stays": _build_struct(
        agent_id=StringType(),
        in_time_local=TimestampNTZType(),
        out_time_local=TimestampNTZType(),
        home_sa2=StringType(),
        work_sa2=StringType(),
        stay_dur_mins=IntegerType(),
        distance_from_home=DoubleType(),
        w=StringType(),
        coords=StringType(),
        distance_from_home_1000=BooleanType(),
        file_date=DateType(),
    ),
    "cell_lines": _build_string_struct("source_path", "raw_line"),
    "geo_hierarchy": StructType(
        [
            StructField("geo_hierarchy_base_id", LongType()),
            *_build_string_struct("state", "gcc", "sa4", "sa3", "sa2"),
            *_build_string_struct("sa2_name", "sa3_name", "sa4_name", "gcc_name"),
        ]
    ),
    "sa4_zones": _build_string_struct(
        "origin_sa4", "origin_gcc", "origin_state", "geom"
    ),
    "sa1_zones": _build_string_struct(
        "origin_sa1",
        "origin_sa2",
        "origin_sa3",
        "origin_sa4",
        "origin_gcc",
        "origin_state",
        "geom",
    ),
    "sa1_boundaries": _build_string_struct(
        "sa1_main16", "sa2_main16", "sa2_name16", "ste_code16", "ste_name16", "geometry"
    ),
    "suburb_boundaries": _build_string_struct("ssc_code16", "ssc_name16", "geometry"),
    "network_nodes": _build_struct(
        node_id=LongType(), lon=DoubleType(), lat=DoubleType()
    ),
    "network_links": _build_struct(
        link_id=StringType(),
        from_node=LongType(),
        to_node=LongType(),
        length_m=IntegerType(),
        modes=ArrayType(StringType()),
    ),
}

# Inputs with boundary geometries. In each, the first column is the zone code and the last is the geometry.
LAYERS = ("sa4_zones", "sa1_zones", "sa1_boundaries", "suburb_boundaries")

# Fields of a cell inventory record, in file order.
INVENTORY_FIELDS = (
    "site_id",
    "site_name",
    "lac",
    "lga_name",
    "site_type",
    "gda_94_longitude",
    "gda_94_latitude",
    "technology",
    "band",
    "cell_sector_no",
    "cell_id",
    "cell_name",
    "sac_id",
    "sa3_code",
    "rnc_bsc",
    "cell_first_seen",
    "antenna_azimuth",
    "beam_width_horizontal",
    "beam_width_vertical",
    "antenna_electric_down_tilt",
    "antenna_mechanical_down_tilt",
    "antenna_height",
    "antenna_gain",
    "antenna_type",
    "cell_power",
    "feeder_length",
    "feeder_size",
    "cell_status",
)


def delivered_schema(name: str) -> StructType:
    """Return the schema of an input's source files, excluding columns derived from the file path."""
    return StructType(
        [
            field
            for field in SCHEMAS[name]
            if field.name not in ("file_date", "source_path")
        ]
    )
