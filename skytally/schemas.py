"""Input schema definitions and schema enforcement for fixed-schema tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target table's schema."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, raising on missing, unexpected or mistyped columns."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    actual = df.dtypes
    if sorted(actual) != sorted(expected):
        missing = [column for column in expected if column not in actual]
        unexpected = [
            column for column in actual if actual.count(column) > expected.count(column)
        ]
        raise SchemaMismatchError(
            f"missing columns: {missing}; unexpected columns: {unexpected}"
        )
    return df if actual == expected else df.select(*schema.names)


def _build_string_schema(names: str) -> StructType:
    return build_schema(**dict.fromkeys(names.split(), STRING))


# Per-flight fields reported by the live feed. Extend with ``build_schema(FEED_FIELDS, ...)``.
FEED_FIELDS = build_schema(
    id=STRING,
    icao_24bit=STRING,
    registration=STRING,
    aircraft_code=STRING,
    origin_airport_iata=STRING,
    destination_airport_iata=STRING,
    airline_icao=STRING,
    airline_iata=STRING,
    flight_number=STRING,
    callsign=STRING,
    squawk=STRING,
    on_ground=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=LONG,
    ground_speed=LONG,
    vertical_speed=LONG,
    heading=LONG,
    position_time=LONG,
)

# Ingestion metadata added to each record.
ARRIVAL_FIELDS = build_schema(
    record_id=LONG, snapshot_ts=TIMESTAMP, received_ts=TIMESTAMP
)

FLIGHTS_SCHEMA = build_schema(ARRIVAL_FIELDS, FEED_FIELDS)

FEED_LINES_SCHEMA = build_schema(
    line_id=LONG,
    file_name=STRING,
    snapshot_ts=TIMESTAMP,
    received_ts=TIMESTAMP,
    payload=STRING,
)

# The columns of the three lookup files, in file order.
AIRPORTS_SCHEMA = _build_string_schema(
    "id ident type name latitude_deg longitude_deg elevation_ft continent iso_country iso_region "
    "municipality scheduled_service gps_code iata_code local_code home_link wikipedia_link keywords"
)
PLANES_SCHEMA = _build_string_schema("aircraft_name aircraft_iata aircraft_code")
AIRLINES_SCHEMA = _build_string_schema(
    "airline_id airline_name airline_alias airline_iata airline_icao airline_callsign "
    "airline_country airline_active"
)

PLANE_MAKERS_SCHEMA = _build_string_schema("aircraft_code manufacturer")

LOOKUP_LINES_SCHEMA = build_schema(line_no=LONG, line_text=STRING)

ORIGIN = "origin_airport_iata"
DESTINATION = "destination_airport_iata"
ROUTE = (ORIGIN, DESTINATION)
