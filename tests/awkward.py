"""A small, fully synthetic test dataset with a high proportion of edge cases."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from skytally import schemas
from skytally.functions.geo import POSITION
from tests.support import (
    AIRLINE_ROWS,
    AIRPORT_ROWS,
    PLANE_ROWS,
    at,
    flight,
    make_rows,
    write_parquet,
)

EDGE_CASE_AIRPORTS = AIRPORT_ROWS + make_rows(
    "iata_code latitude_deg longitude_deg continent",
    ("BBB", "0", "10", "EU"),
    ("CCC", " 1.5e1 ", "-91.", "SA"),
    ("DDD", "NaN", "1f", "NA"),
    ("HHH", "8", "0", "AF"),
    ("III", "-8", "180", "OC"),
    ("JJJ", "89.99", "20", "OC"),
    ("NAN", "-8", "-179.99", "OC"),
    ("KKK", "1e60", "4,5", "AS"),
    ("", "1", "1", "EU"),
    ("LLL", "2", "2", "\\N"),
)
EDGE_CASE_PLANES = PLANE_ROWS + make_rows(
    "aircraft_name aircraft_code",
    ("Acme 100", "A101"),
    ("Acme 200", "A200"),
    ("\\N", "C100"),
    ("", "D100"),
    (' "Éclair", mk 2', "E100"),
    ("Nameless", "\\N"),
)
EDGE_CASE_AIRLINES = AIRLINE_ROWS + make_rows(
    "airline_name airline_iata airline_icao airline_country",
    ("Beta Air", "BB", "BET", "France"),
    ("Alpha Air", "A2", "", "\\N"),
    ("alpha air ", "AA", "\\N", "Peru, Republic of"),
    ("Unknown", "", "N/A", None),
    (None, "GG", "GAM", "Chile"),
    ("\uffee Air", "UU", "UNI", "Peru"),
    ("\U0001f6eb Air", "UU", None, "Peru"),
)
EDGE_CASE_MAKERS = make_rows(
    "aircraft_code manufacturer",
    ("A100", "Acme Works"),
    ("A100", "Acme Aero"),
    ("B700", "\\N"),
    ("XXXX", "Xenon"),
    ("", "Nobody"),
)

_MISSING_VALUES = [None, "", "N/A", "NaN"]
_AIRPORT_CODES = (
    "AAA AAA AAA BBB BBB CCC DDD EEE FFF GGG HHH III JJJ NAN KKK LLL ZZZ aaa".split()
)
_COORDINATES = [
    (0, 0),
    (0, 10),
    (-8, 180),
    (-8, -180),
    (90, 0),
    (89.98, -160),
    (-90, 0),
    (45, 45),
]
_CALLSIGNS = [
    "ALP1",
    " a;b ",
    'say "hi"',
    "two\r\nlines\n",
    "back\\",
    "Ø✈",
    "0012",
    "x" * 5000,
]
_NUMERIC_EDGE_CASES = {
    "on_ground": [None, 2],
    "latitude": [None, math.nan, 91.0, -0.0],
    "longitude": [None, math.inf, -181.0],
    "altitude": [None, 2**63 - 1, -(2**63)],
    "ground_speed": [None, -5, 2**63 - 1],
    "heading": [None],
}


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    flights = _generate_flights(rng)
    airports = [
        {"id": str(n), "ident": f"X{n % 15}", **row}
        for n, row in enumerate(EDGE_CASE_AIRPORTS)
    ]
    new_airport = {
        "id": "99",
        "iata_code": "ZZZ",
        "latitude_deg": "3",
        "continent": "NA",
    }
    tables = {
        "flights": (flights, schemas.FLIGHTS_SCHEMA),
        "feed_lines": (_generate_feed_lines(rng, flights), schemas.FEED_LINES_SCHEMA),
        "airports": (airports, schemas.AIRPORTS_SCHEMA),
        "planes": (EDGE_CASE_PLANES, schemas.PLANES_SCHEMA),
        "airlines": (EDGE_CASE_AIRLINES, schemas.AIRLINES_SCHEMA),
        "plane_makers": (EDGE_CASE_MAKERS, schemas.PLANE_MAKERS_SCHEMA),
        "airport_lines": _lines(
            [*airports[:9], *airports[12:], new_airport], schemas.AIRPORTS_SCHEMA
        ),
        "plane_lines": _lines(
            EDGE_CASE_PLANES[:2] + EDGE_CASE_PLANES[3:], schemas.PLANES_SCHEMA
        ),
        "airline_lines": _lines(EDGE_CASE_AIRLINES[:-2], schemas.AIRLINES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


def _generate_flights(rng: random.Random) -> list[dict]:
    """Generate flights with half-hourly snapshots to hit thresholds exactly, plus a few outliers."""
    half_hours = [*range(-12, -3), *range(-2, 10), 15, 22, *range(73, 81)]
    snapshots = [
        at(-24 * 20),
        *[at(n / 2) for n in half_hours],
        at(40, microseconds=1),
        at(24 * 9),
    ]
    records = []
    for flight_index in range(160):
        start = rng.randrange(len(snapshots))
        route = rng.choices(_AIRPORT_CODES, k=2)
        static_fields = {
            "registration": f"R{rng.randrange(14)}",
            "aircraft_code": rng.choice(
                "A100 A100 A101 A200 B700 C100 D100 E100 XXXX".split()
            ),
            "airline_icao": rng.choice("ALP ALP BET BEC GAM UNI XXX".split()),
            "airline_iata": rng.choice(
                ["AA", "A2", "BB", "GG", "UU", "XX", None, None]
            ),
            "flight_number": f"F{flight_index % 30}",
            "callsign": rng.choice(_CALLSIGNS),
        }
        for snapshot_ts in snapshots[start : start + rng.randint(1, 7)]:
            while (
                not records
                or records[-1]["snapshot_ts"] != snapshot_ts
                or rng.random() < 0.15
            ):
                records.append(
                    _record(
                        rng, f"{flight_index:03x}", route, snapshot_ts, static_fields
                    )
                )
    records.append(flight(None, None, None, at(24 * 10)))
    records += rng.choices(records, k=60)
    rng.shuffle(records)
    return records


def _record(
    rng: random.Random, flight_id: str, route: list, snapshot_ts, static_fields: dict
) -> dict:
    latitude, longitude = [
        x + rng.choice([0, 0, -0.03, 0.07]) for x in rng.choice(_COORDINATES)
    ]
    record = flight(
        flight_id,
        *route,
        snapshot_ts,
        **static_fields,
        received_ts=snapshot_ts
        + timedelta(minutes=rng.choice([1] * 30 + [30, 31, 300])),
        on_ground=rng.choice([0, 0, 1]),
        latitude=float(latitude),
        longitude=float(longitude),
        altitude=rng.choice([0, 999, 1000, 3500, 4000, 4400]),
        ground_speed=rng.randrange(500),
        heading=rng.randrange(360),
    )
    edge_values = {
        **_NUMERIC_EDGE_CASES,
        **dict.fromkeys(["id", *static_fields], _MISSING_VALUES),
    }
    edge_values.update(
        dict.fromkeys(schemas.ROUTE, _MISSING_VALUES + _AIRPORT_CODES[:6])
    )
    record.update(
        {k: rng.choice(v) for k, v in edge_values.items() if rng.random() < 0.06}
    )
    return record


def _generate_feed_lines(rng: random.Random, flights: list[dict]) -> list[dict]:
    """Generate feed lines with duplicates, corrections, later snapshots and malformed payloads."""
    finite_flights = [
        f for f in flights if all(math.isfinite(f.get(name) or 0) for name in POSITION)
    ]
    lines = []
    for line_id, record in enumerate(rng.choices(finite_flights, k=400)):
        fields = {name: record.get(name) for name in schemas.FEED_FIELDS.names}
        fields.update(rng.choice([{}, {}, {"squawk": "7700"}, {"extra": {"a": [1]}}]))
        payload = json.dumps(fields)
        if rng.random() < 0.08:
            malformed_payloads = [
                "",
                "  ",
                "[]",
                payload[:-9],
                payload + "x",
                '{"id":"1","altitude":1.5}',
            ]
            payload = rng.choice(malformed_payloads)
        snapshot_ts = record["snapshot_ts"] + timedelta(days=rng.choice([0, 0, 3]))
        file_name = f"{snapshot_ts:%d%H%M}-{line_id % 2}.jsonl"
        lines.append((line_id, file_name, snapshot_ts, snapshot_ts, payload))
    return make_rows(" ".join(schemas.FEED_LINES_SCHEMA.names), *lines)


def _lines(rows: list[dict], schema) -> tuple:
    def quote_field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    header = (
        [",".join(map(quote_field, schema.names))]
        if schema is schemas.AIRPORTS_SCHEMA
        else []
    )
    records = [
        ",".join(quote_field(row.get(name)) for name in schema.names).rstrip(",")
        for row in rows
    ]
    return (
        make_rows("line_no line_text", *enumerate([*header, *records, ""])),
        schemas.LOOKUP_LINES_SCHEMA,
    )
