"""Tests for reading lookup files and ingesting feed lines. The malformed lines are synthetic."""

import csv
from itertools import product

import pytest

from skytally.schemas import (
    AIRPORTS_SCHEMA,
    FEED_FIELDS,
    FEED_LINES_SCHEMA,
    FLIGHTS_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from skytally.sources.dataset import Dataset
from skytally.sources.feed import ingest, parse_feed_lines
from skytally.sources.lookups import (
    prepare_airports,
    read_airlines,
    read_airports,
    read_planes,
)
from tests.support import (
    at,
    frame,
    make_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_parquet,
)

VALID = None
NOT_AN_OBJECT = "not_one_json_object"
WRONG_TYPE = "wrong_field_type"

PAYLOADS = {
    "{}": VALID,
    ' {"altitude": -9223372036854775808, "latitude": 1e2, "longitude": 3} ': VALID,
    '{"ALTITUDE": "x", "extra": {"altitude": [true]}, "heading": null}': VALID,
    '{"callsign": "}]},{"}': VALID,
    '{"deep": ' + '[{"a":' * 20_000 + "1" + "}]" * 20_000 + "}": VALID,
    '{"a": "\\":", "'
    + "é" * 60_000
    + '" : {"'
    + "\\n" * 60_000
    + '": 1}, "heading": 1}': VALID,
    '{"big": ' + "9" * 5000 + ', "latitude": 0.' + "1" * 5000 + "}": VALID,
    '{"skytally_envelope_end": "text"}': VALID,
    '{"id":"a"},{"skytally_envelope_end":true}]} junk': NOT_AN_OBJECT,
    '{"' + "k" * 60_000 + '\\x": 1}': NOT_AN_OBJECT,
    '{"altitude": ' + "9" * 5000 + "}": WRONG_TYPE,
    "": "blank",
    " \t": "blank",
    '{"id": "a"': NOT_AN_OBJECT,
    '{"id": "a"} x': NOT_AN_OBJECT,
    '{"id": "a"}}': NOT_AN_OBJECT,
    '{"id": "a"}]}': NOT_AN_OBJECT,
    '{"id": "a"},{"id": "b"}': NOT_AN_OBJECT,
    '{"id": "a"},{}]}': NOT_AN_OBJECT,
    '{"id": "a",}': NOT_AN_OBJECT,
    "{'id': 'a'}": NOT_AN_OBJECT,
    '[{"id": "a"}]': NOT_AN_OBJECT,
    "null": NOT_AN_OBJECT,
    "12": NOT_AN_OBJECT,
    '{"latitude": NaN}': NOT_AN_OBJECT,
    '{"latitude": "NaN"}': WRONG_TYPE,
    '{"latitude": ""}': WRONG_TYPE,
    '{"altitude": "1"}': WRONG_TYPE,
    '{"altitude": 1.0}': WRONG_TYPE,
    '{"altitude": 1e2}': WRONG_TYPE,
    '{"altitude": 9223372036854775808}': WRONG_TYPE,
    '{"altitude": [1], "id": "a"}': WRONG_TYPE,
    '{"on_ground": true}': WRONG_TYPE,
}


def feed_lines(spark, payloads):
    lines = [
        (line_id, "a.jsonl", at(), at(), payload)
        for line_id, payload in enumerate(payloads)
    ]
    return frame(
        spark, make_rows(" ".join(FEED_LINES_SCHEMA.names), *lines), FEED_LINES_SCHEMA
    )


@pytest.fixture
def text_file(tmp_path):
    def write_lines(*lines):
        path = tmp_path / "lookup.csv"
        path.write_text("\n".join(lines), encoding="utf-8")
        return str(path)

    return write_lines


def test_parse_assigns_expected_rejection_reasons(spark):
    parsed = parse_feed_lines(feed_lines(spark, PAYLOADS))
    assert dict(collect_sorted_rows(parsed, "payload", "reason")) == PAYLOADS


def test_json_is_parsed_once_with_downstream_filter(spark):
    parsed = parse_feed_lines(feed_lines(spark, PAYLOADS)).filter(
        "reason IS NULL AND id > 'a'"
    )
    assert get_physical_plan(parsed).count("from_json") == 1


def test_ingest_writes_records_and_quarantine_with_extended_schema(spark, tmp_path):
    lines = feed_lines(
        spark, [r'{"id": "\u00e9\n", "seats": 180}', '{"seats": "many"}']
    )
    for _ in range(2):
        ingested = ingest(
            lines, str(tmp_path / "out"), build_schema(FEED_FIELDS, seats=LONG)
        )
    assert collect_sorted_rows(ingested.records, "line_id", "id", "seats") == [
        (0, "é\n", 180)
    ]
    assert collect_sorted_rows(
        ingested.quarantine, "file_name", "payload", "reason"
    ) == [("a.jsonl", '{"seats": "many"}', WRONG_TYPE)]


def test_long_json_value_is_not_treated_as_long_key(spark):
    parsed = parse_feed_lines(
        feed_lines(spark, ['{"id": "' + "x" * 60_000 + '", ":": 1}'])
    )
    assert collect_sorted_rows(parsed, "id") == [("x" * 60_000,)]


def test_reingestion_removes_stale_rows(spark, tmp_path):
    for payload, expected_counts in [("{", (0, 1)), ("{}", (1, 0)), ("{", (0, 1))]:
        ingested = ingest(feed_lines(spark, [payload]), str(tmp_path))
        assert (
            ingested.records.count(),
            ingested.quarantine.count(),
        ) == expected_counts


def test_csv_readers_preserve_quoted_carriage_returns_and_split_on_crlf(
    spark, text_file
):
    planes = read_planes(spark, text_file('"Acme\r100",,A100\r', ""))
    assert collect_sorted_rows(planes) == [("Acme\r100", "A100")]
    airlines = read_airlines(spark, text_file('1,"Alpha\rAir",,AA,ALP,,France\r', ""))
    assert collect_sorted_rows(airlines) == [("Alpha\rAir", "AA", "ALP", "France")]
    airports = read_airports(
        spark, text_file('1,X,large,"a\rb",1,2,,EU,,,,,,AAA\r', "")
    )
    assert collect_sorted_rows(airports) == [("AAA", 1.0, 2.0, "EU")]


def test_read_airports_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        "iata_code,continent,latitude_deg,longitude_deg\nA,EU,1,2"
    )
    (tmp_path / "b.csv").write_text(
        "longitude_deg,latitude_deg,continent,iata_code\r\n4,3,NA,B"
    )
    assert collect_sorted_rows(read_airports(spark, str(tmp_path))) == [
        ("A", 1, 2, "EU"),
        ("B", 3, 4, "NA"),
    ]


def test_flights_with_extras_merges_schemas_across_files(spark, tmp_path):
    for name in ("receiver", "remark"):
        schema = build_schema(FLIGHTS_SCHEMA, **{name: STRING})
        write_parquet(
            tmp_path / f"flights.parquet/{name}.parquet", [{name: "x"}], schema
        )
    flights = Dataset(spark, str(tmp_path)).flights_with_extras()
    assert collect_sorted_rows(flights, "receiver", "remark") == [
        (None, "x"),
        ("x", None),
    ]


def test_read_airports_handles_malformed_and_incomplete_rows(spark, text_file):
    path = text_file(
        ",".join(f'"{name}"' for name in AIRPORTS_SCHEMA.names),
        '1,"X","large","a ""b"", c",1.5,-2,,"NA",,,,,,"AAA",,,,,"surplus"',
        '2,"Y","small","unclosed,1,2,,EU,,,,,,BBB',
        ',"Z","small","no id",x," 3 ",,"EU",,,,,," c "',
        '4,"W","small","no code",1,2,,"EU",,,,,,"\\N"',
        '5,"V","small","no continent",1,2,,"",,,,,,"DDD"',
        "",
    )
    assert collect_sorted_rows(read_airports(spark, path)) == [
        (" c ", None, 3.0, "EU"),
        ("AAA", 1.5, -2.0, "NA"),
    ]


def test_read_airports_resolves_columns_by_header(spark, text_file):
    path = text_file(
        "time zone,continent,longitude_deg,iata_code,latitude_deg", "0,EU,2,AAA,1"
    )
    assert collect_sorted_rows(read_airports(spark, path)) == [("AAA", 1.0, 2.0, "EU")]


def test_coordinates_must_be_finite_decimal_numbers(spark):
    valid_cases = {"1": 1.0, " -.5 ": -0.5, "+2.": 2.0, "25E-2": 0.25}
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e39", "1f", "2d", "0x1p3", "1,5", ".", "1 2", "٣"]
    )
    rows = make_rows(
        "iata_code latitude_deg continent",
        *[(text, text, "EU") for text in valid_cases | invalid_cases],
    )
    airports = prepare_airports(frame(spark, rows, AIRPORTS_SCHEMA))
    assert (
        dict(collect_sorted_rows(airports, "iata_code", "latitude_deg"))
        == valid_cases | invalid_cases
    )


def test_read_planes_preserves_special_characters_in_names(spark, tmp_path):
    names = sorted("".join(chars) for chars in product('"\\, #é', repeat=3))
    with open(tmp_path / "models.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows((name, "", "A100") for name in names)
    assert collect_sorted_rows(read_planes(spark, file.name)) == [
        (name, "A100") for name in names
    ]


def test_read_planes_handles_many_extra_fields(spark, text_file):
    assert collect_sorted_rows(
        read_planes(spark, text_file("Acme,,A100" + "," * 30_000))
    ) == [("Acme", "A100")]


def test_read_airlines_keeps_duplicates_and_drops_rows_without_codes(spark, text_file):
    path = text_file(
        '1,"Alpha, Ltd",\\N,"AA",,"ALPHA","France","Y"',
        '1,"Alpha, Ltd",\\N,"AA",,"ALPHA","France","Y"',
        '2,"Unknown",\\N,"","N/A"',
        '3,"Nocode",\\N,"",\\N,"","Peru","N"',
    )
    assert collect_sorted_rows(read_airlines(spark, path)) == [
        ("Alpha, Ltd", "AA", None, "France"),
        ("Alpha, Ltd", "AA", None, "France"),
        ("Unknown", None, "N/A", None),
    ]


def test_read_planes_accepts_custom_column_order(spark, text_file):
    schema = build_schema(aircraft_code=STRING, aircraft_name=STRING)
    assert collect_sorted_rows(read_planes(spark, text_file("A100,Acme"), schema)) == [
        ("Acme", "A100")
    ]
