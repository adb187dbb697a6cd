"""Small test datasets. All IDs, locations and malformed values are synthetic."""

import csv
import random
import uuid
from datetime import date, datetime, timedelta
from functools import cache
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.sources.schemas import INVENTORY_FIELDS, SCHEMAS, delivered_schema

NAN, INF = float("nan"), float("inf")
DAY = date(2024, 4, 1)


def at(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_feed_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(schema.names, r)) for r in rows]), schema
    )


def write_tables(root: Path, **tables: list[dict]) -> str:
    """Write inputs as consolidated Parquet tables."""
    root.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), root / f"{name}.parquet")
    return str(root)


def write_raw_feeds(root: Path, **tables: list[dict]) -> str:
    """Append inputs using the directory layout and file formats of the raw feeds."""
    for name, rows in tables.items():
        (root / name).mkdir(parents=True, exist_ok=True)
        sorted_rows = sorted(rows, key=lambda row: _delivery_folder(name, row))
        for folder, group in groupby(
            sorted_rows, lambda row: _delivery_folder(name, row)
        ):
            path = root / name / folder / f"part-{str(uuid.uuid4())[9:23]}"
            path.parent.mkdir(exist_ok=True)
            _write_delivery(path, name, list(group))
    return str(root)


def _delivery_folder(name: str, row: dict) -> str:
    if name == "cell_lines":
        return row["source_path"].split("/")[1]
    if "file_date" in row:
        return f"{row['file_date']:%Y%m%d}"
    return "latest" if name == "geo_hierarchy" else ""


def _write_delivery(path: Path, name: str, rows: list[dict]) -> None:
    columns = delivered_schema(name).names
    if name == "cell_lines":
        path.write_text(
            "".join(f"{row['raw_line']}\n" for row in rows), encoding="utf-8"
        )
    elif name == "agent_weights" or name.endswith("_boundaries"):
        with path.open("w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter="," if name == "agent_weights" else "|")
            if name != "agent_weights":
                writer.writerow([column.upper() for column in columns])
            writer.writerows([row.get(column) for column in columns] for row in rows)
    else:
        pq.write_table(arrow_table(delivered_schema(name), rows), path)


def wkt_ring(*points: tuple[float, float]) -> str:
    return "(" + ", ".join(f"{x} {y}" for x, y in (*points, points[0])) + ")"


def wkt_box(west: float, south: float, east: float, north: float) -> str:
    return wkt_ring((west, south), (east, south), (east, north), (west, north))


def route(
    *links: str, start: datetime = at("08:00"), seconds: int = 60, metres: float = 100.0
) -> str:
    times = [
        start + timedelta(seconds=seconds * step) for step in range(len(links) + 1)
    ]
    return "->".join(
        f"1/{link}/{a}/{b}/{metres}/s" for link, a, b in zip(links, times, times[1:])
    )


def make_leg(
    route_taken: str | None,
    mode: str | None = "CAR",
    start=(None, None),
    end=(None, None),
) -> dict:
    endpoints = dict(
        zip(("start_lon", "start_lat", "end_lon", "end_lat"), (*start, *end))
    )
    return {"route_taken": route_taken, "mode": mode, **endpoints}


def trip(**overrides) -> dict:
    defaults = {
        "agent_id": "a",
        "start_geo_unit_id": 1,
        "end_geo_unit_id": 2,
        "file_date": DAY,
    }
    return {**defaults, "start_time": at("08:00"), "end_time": at("08:30"), **overrides}


def make_inventory_line(day: str = "20240401", **fields: object) -> dict:
    fields = {
        "lac": 7,
        "cell_id": 1,
        "gda_94_longitude": 150.01,
        "gda_94_latitude": -33.99,
        **fields,
    }
    line = "|".join(str(fields.get(name, "")) for name in INVENTORY_FIELDS)
    return {"source_path": f"inventory/{day}/cells.txt", "raw_line": line}


# Dates in three months, with gaps. Daylight saving time ends on 7 April and starts on 6 October.
DAYS = [
    date(2024, 3, 30),
    date(2024, 3, 31),
    date(2024, 4, 6),
    date(2024, 4, 7),
    date(2024, 10, 6),
]

BOUNDARY_WKTS = [
    f"POLYGON ({wkt_box(150, -34, 150.125, -33.875)}, {wkt_box(150.03125, -33.96875, 150.0625, -33.9375)})",
    f" polygon({wkt_box(150.25, -34, 150.125, -33.875)})\n",
    f"POLYGON ({wkt_ring((150, -33.875), (150.125, -33.875), (150.125, -33.875), (150.0625, -33.75))})",
    f"MULTIPOLYGON (({wkt_box(150.1875, -33.8125, 150.25, -33.75)}), ({wkt_box(150.04, -33.96, 150.05, -33.95)}))",
    f"POLYGON ({wkt_ring((150.09, -33.99), (150.21, -33.93), (150.13, -33.91), (150.1, -33.8))})",
    None,
    "  ",
    "multipolygon  empty",
    "POLYGON ((150 -34, 151 -34, 151 -33, 150 -33))",
    "POLYGON ((150 -34, 151 -34, 150 -34))",
    "POLYGON ((150 -34 0, 151 -34 0, 151 -33 0, 150 -34 0))",
    "POLYGON ((150 -34, 151 -34, 151",
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Generate all input tables with many duplicates and key skew: one agent has a third of the rows."""
    generator = _Draws(random.Random(20240401))
    return {
        "trips": generator.with_repeats(
            [generator.trip() for _ in range(420)], "end_time", "list_of_links"
        ),
        "agent_weights": generator.with_repeats(
            [generator.weight_row() for _ in range(70)], "weight"
        ),
        "stays": generator.with_repeats(
            [generator.stay() for _ in range(420)], "w", "stay_dur_mins"
        ),
        "cell_lines": [generator.cell_line() for _ in range(160)],
        "geo_hierarchy": [_make_geo_unit(unit_id) for unit_id in range(1, 17)]
        + [{"geo_hierarchy_base_id": 17}],
        **_make_zone_layers(),
        **_make_road_network(generator),
    }


def _make_geo_unit(unit_id: int) -> dict:
    state = "1" if unit_id <= 8 else str(unit_id - 7)
    sa4 = f"{state}0{unit_id % 2}"
    sa3 = f"{sa4}0{unit_id % 4}"
    return {
        "geo_hierarchy_base_id": unit_id,
        "state": state,
        "gcc": None if unit_id == 3 else f"{state}CITY",
        "sa4": sa4,
        "sa3": sa3,
        "sa2": f"{sa3}1",
        "sa2_name": ("Zoë's Gap", "Zoe's Gap", None)[unit_id % 3],
        "sa3_name": f"Shire {unit_id}",
        "sa4_name": 'The "Coast", North',
        "gcc_name": "City",
    }


def _make_zone_layers() -> dict[str, list[dict]]:
    zones = [
        {
            "origin_sa4": f"10{n % 4}",
            "origin_sa1": f"1{n:04}",
            "origin_state": "1",
            "geom": wkt,
        }
        for n, wkt in enumerate(BOUNDARY_WKTS)
    ]
    suburbs = [f"POLYGON ({wkt_box(149.9, -34.1, 150.11, -33.85)})", *BOUNDARY_WKTS[1:]]
    return {
        "sa4_zones": zones + zones[1:2],
        "sa1_zones": zones + zones[:1],
        "sa1_boundaries": [
            {
                "sa1_main16": f"1{n:04}",
                "sa2_main16": {0: "100001", 1: "100001", 4: "101011"}.get(n),
                "geometry": wkt and wkt.strip("\n"),
            }
            for n, wkt in enumerate(BOUNDARY_WKTS)
        ],
        "suburb_boundaries": [
            {
                "ssc_code16": f"S{n}",
                "ssc_name16": 'Café "Ré", East',
                "geometry": wkt and wkt.strip("\n"),
            }
            for n, wkt in enumerate(suburbs)
        ],
    }


def _make_road_network(generator: "_Draws") -> dict[str, list[dict]]:
    """Build a road grid with many equal-cost paths, parallel links, a self-loop, a disconnected component and invalid rows."""
    nodes = [
        {"node_id": n, "lon": 150.003 + n % 6 / 19, "lat": -34.002 + n // 6 / 21}
        for n in range(38)
    ]
    edges = [(n, n + 1) for n in range(36) if n % 6 < 5] + [
        (n + 6, n) for n in range(30)
    ]
    links = [
        {
            "link_id": f"R{i}",
            "from_node": a,
            "to_node": b,
            "length_m": generator.mostly(5000, 5000, 10_000, 10_000, None, 0),
            "modes": generator.mostly(
                ["WALK", "CAR"], ["CAR"], ["CAR", None], ["TRAIN"], [], None
            ),
        }
        for i, (a, b) in enumerate(
            [*edges, (0, 1), (7, 7), (36, 37), (3, None), (99, 4)]
        )
    ]
    return {
        "network_nodes": [{"node_id": 14}, *nodes[:14], *nodes[15:]],
        "network_links": links,
    }


class _Draws:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def one(self, *options):
        return self.chance.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.chance.random() < 0.85 else self.one(*edge_cases)

    def with_repeats(self, rows: list[dict], *mutable_columns: str) -> list[dict]:
        duplicates = []
        for row in self.chance.sample(rows, len(rows) // 4):
            column = self.one("agent_id", "file_date", *mutable_columns)
            duplicates.append(
                row
                if column == "agent_id"
                else {**row, column: self.one(*rows)[column]}
            )
        return rows + duplicates

    def agent(self) -> str | None:
        return self.mostly(
            self.one("0000", "0000", "a1", "A1", "é"), None, "", " a1", "b2"
        )

    def mode(self) -> str | None:
        valid_mode = self.one("WALK", "WALK", "CAR", "CAR", "BUS", "TRAM")
        return self.mostly(valid_mode, None, "", " ", "walk", " Car ")

    def weight(self) -> str | None:
        edge_cases = (
            None,
            "",
            "0",
            "0.4",
            "-1",
            "-2.9",
            "n/a",
            "NaN",
            "1d",
            "2147483648",
            "1e1",
            " 7 ",
            "+3.",
        )
        return self.one(
            self.one("1", "2", "12.7"),
            self.mostly("5", *edge_cases),
            self.one("3", *edge_cases),
        )

    def time(self, day: date) -> datetime:
        midnight = datetime.combine(
            day - timedelta(self.mostly(0, 1, 2, 9)), datetime.min.time()
        )
        minutes = self.chance.randrange(0, 1200, 30)
        return midnight + timedelta(
            minutes=minutes, microseconds=self.mostly(0, 1, 500_000)
        )

    def later(self, time: datetime) -> datetime | None:
        seconds = self.mostly(
            self.one(600, 1800, 3600, 5400), 0, 0.5, -60, 1.9, 200_000, None
        )
        return None if seconds is None else time + timedelta(seconds=seconds)

    def position(self) -> tuple:
        grid_point = (
            150 + self.chance.randrange(-1, 10) / 32,
            -34 + self.chance.randrange(-1, 10) / 32,
        )
        random_point = [
            round(self.chance.uniform(*span), 4)
            for span in ((149.97, 150.28), (-34.03, -33.72))
        ]
        edge_cases = (
            (None, -33.9),
            (0.0, 0.0),
            (99999.0, 99999.0),
            (-33.9, 150.1),
            (179.999, 89.99),
            (150.1, None),
        )
        return self.mostly(self.one(grid_point, tuple(random_point)), *edge_cases)

    def link(self) -> str:
        return self.mostly(f"R{self.chance.randrange(7)}", "", " R1", "T9", "Ü")

    def route(self, time: datetime) -> str | None:
        segments = []
        for _ in range(self.chance.randint(1, 4)):
            entry_time = time
            time = time + timedelta(seconds=self.mostly(self.one(30, 45, 60), 0, -5))
            tokens = [
                self.one("1", "-1"),
                self.link(),
                f"{entry_time:%F %T}",
                f"{time:%F %T}",
                "250.5",
                "s",
            ]
            if self.chance.random() < 0.15:
                timestamp_variants = (
                    f"{time:%FT%T}",
                    f"{time:%F %T}.5",
                    "2024-4-1 8:00:00",
                )
                tokens[self.one(2, 3)] = self.one(
                    "", "null", "2024-02-30 10:00:00", *timestamp_variants
                )
            tokens[4] = self.mostly(
                self.one("250.5", "80"), "", "n/a", "-4", "0", " 12 ", "NaN", "1e2"
            )
            segments.append("/".join(tokens[: self.mostly(6, 6, 6, 1, 2, 4)]))
        route_text = "->".join(segments)
        return self.mostly(route_text, None, "", f"{route_text}/", f"{route_text}->")

    def trip(self) -> dict:
        day = self.one(*DAYS)
        start = self.time(day)
        legs = [
            make_leg(
                self.route(start + timedelta(minutes=4 * n)),
                self.mode(),
                self.position(),
                self.position(),
            )
            for n in range(self.chance.randint(1, 4))
        ]
        segments = [
            segment
            for leg in legs
            for segment in (leg["route_taken"] or "").split("->")
        ]
        links = [segment.split("/")[1] for segment in segments if "/" in segment]
        return {
            "start_geo_unit_id": self.mostly(
                self.one(1, 1, 2, 3, self.chance.randint(1, 17)), None, 99
            ),
            "end_geo_unit_id": self.mostly(
                self.one(1, 1, 2, 3, self.chance.randint(1, 17)), None, 99
            ),
            "start_time": self.mostly(start, start, None),
            "end_time": self.later(start),
            "agent_id": self.agent(),
            "distance": self.mostly(
                self.chance.randrange(1, 40) * 250.0, None, -1.0, 0.0, NAN, INF
            ),
            "list_of_modes": self.mostly(
                [leg["mode"] for leg in legs], None, [], [None, None]
            ),
            "list_of_links": self.mostly(
                links, None, [], [None, *links], [*links, None]
            ),
            "links_info": self.mostly(legs, None, [], [None, *legs], [*legs, legs[0]]),
            "dominant_mode": self.mode(),
            "file_date": day,
        }

    def weight_row(self) -> dict:
        return {
            "agent_id": self.agent() or None,
            "weight": self.weight(),
            "file_date": self.one(*DAYS, DAY),
        }

    def stay(self) -> dict:
        day = self.one(*DAYS)
        start, (lon, lat) = self.time(day), self.position()
        zones = ("100001", "101011", "100021", "201011")
        return {
            "agent_id": self.agent(),
            "in_time_local": self.mostly(start, start, None),
            "out_time_local": self.later(start),
            "home_sa2": self.mostly(self.one(*zones), None, "", "199999"),
            "work_sa2": self.mostly(self.one(*zones), None, "", "199999"),
            "stay_dur_mins": self.mostly(
                self.one(10, 30, 31, 60, 92), None, 0, -5, 2_000_000_000
            ),
            "distance_from_home": self.mostly(self.one(0.0, 1000.0, 1000.5), None, NAN),
            "w": self.weight(),
            "coords": self.mostly(
                f"{lon},{lat}", None, "", f" {lon} , {lat} ", f"{lon},{lat},5", "150.1"
            ),
            "distance_from_home_1000": self.one(True, True, True, False, None),
            "file_date": day,
        }

    def cell_line(self) -> dict:
        cell_id = self.chance.randrange(14)
        site = (150.01 + cell_id // 2 / 32, -33.99 + cell_id // 2 / 40)
        lon, lat = self.mostly(site, self.position(), ("TBC", " -33.9 "))
        row = make_inventory_line(
            self.mostly(f"{self.one(*DAYS):%Y%m%d}", "manual"),
            lac=self.mostly(7, 7, ""),
            cell_id=cell_id,
            antenna_azimuth=("0", "120.5", "-90", "", "400", "n/a")[cell_id % 6],
            gda_94_longitude=lon or "",
            gda_94_latitude=lat or "",
            site_name=self.one(' Mt "Bäld", East ', "Hill\\", ""),
            technology=self.one("4G", ""),
            cell_status=self.one(
                "ACTIVE", "ACTIVE", self.one(" active ", "LOCKED", "", " ")
            ),
        )
        line = row["raw_line"]
        return {
            **row,
            "raw_line": self.mostly(line, "", "# note", f"{line}|extra", line[:-12]),
        }
