"""Load the airport, aircraft model and airline lookups from text files or tables.

Codes are not unique in any of these lookups and are not deduplicated here. The enrichment step
decides whether a duplicate join key fans a flight out into multiple rows.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StructType

from skytally.functions.geo import AIRPORT_POINT, is_valid_coordinate
from skytally.functions.text import clean_lookup_value, parse_decimal
from skytally.runtime import files
from skytally.runtime.scratch import materialize_all
from skytally.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    PLANES_SCHEMA,
    STRING,
    build_schema,
)

# Embedded quotes are escaped by doubling. PERMISSIVE mode pads short records with nulls.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables, reduced to the rows and columns needed for enrichment."""

    airports: DataFrame
    planes: DataFrame
    airlines: DataFrame

    @classmethod
    def from_tables(
        cls, airports: DataFrame, planes: DataFrame, airlines: DataFrame
    ) -> "Lookups":
        """Build the lookups from tables containing the source file columns as strings."""
        return cls(
            prepare_airports(airports),
            prepare_planes(planes),
            prepare_airlines(airlines),
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        airports_path: str,
        planes_path: str,
        airlines_path: str,
    ) -> "Lookups":
        """Load the lookups from the three CSV files."""
        return cls(
            read_airports(spark, airports_path),
            read_planes(spark, planes_path),
            read_airlines(spark, airlines_path),
        )

    def stored(self) -> "Lookups":
        """Materialize the lookups in scratch space so that repeated joins do not reparse them."""
        return Lookups(**materialize_all(self.airports.sparkSession, vars(self)))


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read airport files, taking the column order from each file's header when present."""
    paths_by_header = files.group_by_header(spark, [path]) or {"": [path]}
    group_dfs = [
        parse_airport_lines(_read_lines(spark, paths), _infer_airport_schema(header))
        for header, paths in paths_by_header.items()
    ]
    return reduce(DataFrame.union, group_dfs)


def read_planes(
    spark: SparkSession, path: str, schema: StructType = PLANES_SCHEMA
) -> DataFrame:
    """Read a headerless file of aircraft models. ``schema`` lists its columns in order."""
    return parse_plane_lines(_read_lines(spark, path), schema)


def read_airlines(
    spark: SparkSession, path: str, schema: StructType = AIRLINES_SCHEMA
) -> DataFrame:
    """Read a headerless file of airlines. ``schema`` lists its columns in order."""
    return parse_airline_lines(_read_lines(spark, path), schema)


def parse_airport_lines(
    lines: DataFrame, schema: StructType = AIRPORTS_SCHEMA
) -> DataFrame:
    """Parse ``line_text`` into the airport lookup, skipping header rows at any position."""
    header_column = "id" if "id" in schema.names else "iata_code"
    return prepare_airports(
        _parse_csv_lines(lines, schema).filter(
            ~col(header_column).eqNullSafe(header_column)
        )
    )


def parse_plane_lines(
    lines: DataFrame, schema: StructType = PLANES_SCHEMA
) -> DataFrame:
    """Parse ``line_text`` into the aircraft model lookup."""
    return prepare_planes(_parse_csv_lines(lines, schema))


def parse_airline_lines(
    lines: DataFrame, schema: StructType = AIRLINES_SCHEMA
) -> DataFrame:
    """Parse ``line_text`` into the airline lookup."""
    return prepare_airlines(_parse_csv_lines(lines, schema))


def prepare_airports(airports: DataFrame) -> DataFrame:
    """Return airports with both an IATA code and a continent. Malformed coordinates become null."""
    return airports.select(
        clean_lookup_value("iata_code").alias("iata_code"),
        parse_decimal("latitude_deg", "float").alias("latitude_deg"),
        parse_decimal("longitude_deg", "float").alias("longitude_deg"),
        clean_lookup_value("continent").alias("continent"),
    ).dropna(subset=["iata_code", "continent"])


def prepare_planes(planes: DataFrame) -> DataFrame:
    """Return aircraft models that have an aircraft code."""
    return _values(planes, "aircraft_name", "aircraft_code").dropna(
        subset=["aircraft_code"]
    )


def prepare_airlines(airlines: DataFrame) -> DataFrame:
    """Return airlines that have an IATA or ICAO code, including inactive ones."""
    cleaned = _values(
        airlines, "airline_name", "airline_iata", "airline_icao", "airline_country"
    )
    return cleaned.dropna(how="all", subset=["airline_iata", "airline_icao"])


def prepare_makers(manufacturers: DataFrame) -> DataFrame:
    """Return one manufacturer per aircraft code, choosing the lexicographically smallest."""
    cleaned = _values(manufacturers, "aircraft_code", "manufacturer").dropna()
    return cleaned.groupBy("aircraft_code").agg(
        F.min("manufacturer").alias("manufacturer")
    )


def prepare_airfields(airports: DataFrame, id_column: str = "ident") -> DataFrame:
    """Return airfields with a non-null ``id_column`` and valid coordinates, parsed as doubles."""
    airfields = airports.select(
        clean_lookup_value(id_column).alias("airport_ident"),
        parse_decimal("latitude_deg", "double").alias("latitude_deg"),
        parse_decimal("longitude_deg", "double").alias("longitude_deg"),
    )
    return airfields.dropna().filter(is_valid_coordinate(AIRPORT_POINT))


def _infer_airport_schema(first_line: str) -> StructType:
    header = first_line.replace('"', "").split(",")
    if not {"iata_code", "continent", *AIRPORT_POINT} <= set(header):
        return AIRPORTS_SCHEMA
    columns = [
        name if name in AIRPORTS_SCHEMA.names else f"unused_{i}"
        for i, name in enumerate(header)
    ]
    return build_schema(**dict.fromkeys(columns, STRING))


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines terminated by LF or CRLF, preserving any other carriage returns."""
    lines = spark.read.text(paths, lineSep="\n")
    return lines.select(regexp_replace("value", r"\r\z", "").alias("line_text"))


def _parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line independently so that an unclosed quote cannot affect subsequent lines.

    Extra fields are dropped first because the parser stops if a line has too many.
    """
    truncated_line = regexp_extract(
        "line_text",
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(schema) - 1}}}+",
        0,
    )
    record = from_csv(truncated_line, schema.simpleString(), _CSV_OPTIONS)
    return lines.select(inline(array(record)))


def _values(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*[clean_lookup_value(name).alias(name) for name in columns])
