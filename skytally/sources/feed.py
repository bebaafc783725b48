"""Readers for typed flight records, and parsing and ingestion of raw JSON feed lines."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from skytally.schemas import (
    ARRIVAL_FIELDS,
    BOOLEAN,
    FEED_FIELDS,
    FEED_LINES_SCHEMA,
    FLIGHTS_SCHEMA,
    STRING,
    build_schema,
)
from skytally.storage.tables import emptying_unwritten

QUARANTINE_SCHEMA = build_schema(FEED_LINES_SCHEMA, reason=STRING)

# Spark's JSON parser ignores trailing content after the first value. To detect it, each payload is
# parsed as the first element of an array whose second element must be an unguessable sentinel.
_ELEMENTS = "skytally_envelope_elements"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# The parser's 50,000-byte key limit is not configurable. No field name is that long, so keys that
# could reach it are replaced with "" before parsing. The regex skips other strings as whole tokens.
_LONG_KEY_THRESHOLD = 10_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_LONG_KEY_PATTERN = (
    rf'"{_JSON_CHAR_PATTERN}{{{_LONG_KEY_THRESHOLD},}}+"(?=[ \t\r\n]*+:)'
)
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN})"{_JSON_CHAR_PATTERN}*+")*+){_LONG_KEY_PATTERN}'


@dataclass(frozen=True)
class IngestResult:
    """The valid records and quarantined lines written by ``ingest``."""

    records: DataFrame
    quarantine: DataFrame


def read_flights(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType = FLIGHTS_SCHEMA,
    file_format: str = "parquet",
) -> DataFrame:
    """Read landed flight records. Extend ``schema`` to include additional feed columns."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(location)
    )


def with_capture_metadata(records_df: DataFrame, snapshot_ts: Column) -> DataFrame:
    """Add the flights table's ingestion metadata to records that have only the feed fields.

    Arrival order is unknown, so ``record_id`` is a content hash, which gives duplicates the same
    id. It is negative so that any record assigned an id on arrival takes precedence.
    """
    timestamped_df = records_df.withColumns(
        {"snapshot_ts": snapshot_ts, "received_ts": snapshot_ts}
    )
    content_hash_sql = "xxhash64(to_json(struct(*), map('timeZone', 'UTC')))"
    with_id_df = timestamped_df.withColumn(
        "record_id", expr(f"-1 - shiftrightunsigned({content_hash_sql}, 1)")
    )
    feed_cols = [
        name for name in records_df.columns if name not in ARRIVAL_FIELDS.names
    ]
    return with_id_df.select(*ARRIVAL_FIELDS.names, *feed_cols)


def read_feed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the table of raw, unparsed feed lines."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(location)


def parse_feed_lines(
    lines_df: DataFrame, feed_schema: StructType = FEED_FIELDS
) -> DataFrame:
    """Parse each payload into feed columns and add a ``reason`` that is null for valid lines.

    A valid payload is exactly one JSON object whose numeric fields match their declared types.
    Unknown keys are ignored regardless of length or nesting depth, and missing fields are null.
    The rejection reasons are ``blank``, ``not_one_json_object`` and ``wrong_field_type``.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    element_schema = build_schema(feed_schema, **{sentinel: BOOLEAN})
    envelope_schema = build_schema(
        **{_ELEMENTS: ArrayType(element_schema)}, _unparsed=STRING
    )
    sanitized_payload = regexp_replace("payload", _UP_TO_LONG_KEY_PATTERN, '$1""')
    payload = when(
        octet_length("payload") > _LONG_KEY_THRESHOLD, sanitized_payload
    ).otherwise(col("payload"))
    envelope_json = concat(
        lit(f'{{"{_ELEMENTS}":['), payload, lit(f',{{"{sentinel}":true}}]}}')
    )
    # The inline generator blocks predicate pushdown, which would duplicate the from_json call.
    parsed_df = lines_df.select(
        "*",
        inline(array(from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS))),
    )

    record = get(_ELEMENTS, 0)
    is_single_object = (
        (size(_ELEMENTS) == 2) & get(_ELEMENTS, 1)[sentinel] & record.isNotNull()
    )
    reason = (
        when(is_single_object, when(col("_unparsed").isNotNull(), "wrong_field_type"))
        .when(col("payload").rlike(r"\S"), "not_one_json_object")
        .otherwise("blank")
    )
    validated_df = parsed_df.withColumns({"_record": record, "reason": reason})
    return validated_df.select(*lines_df.columns, "_record.*", "reason").drop(sentinel)


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed records, each with its source line id and file name."""
    return parsed_df.filter("reason IS NULL").drop("payload", "reason")


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine."""
    return parsed_df.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.names)


def as_flights(records_df: DataFrame) -> DataFrame:
    """Convert typed records to the flights schema, using ``line_id`` as ``record_id``."""
    return records_df.withColumnRenamed("line_id", "record_id").drop("file_name")


def ingest(
    lines_df: DataFrame, target: str, feed_schema: StructType = FEED_FIELDS
) -> IngestResult:
    """Write valid records to ``target/table=records`` and the rest to ``target/table=quarantine``.

    One partitioned write produces both tables, so each line is read and parsed once with no
    shuffle. Each batch needs its own ``target``; ingesting there again overwrites both tables.
    """
    is_invalid = col("reason").isNotNull()
    routed_df = parse_feed_lines(lines_df, feed_schema).withColumns(
        {
            "payload": when(is_invalid, col("payload")),
            "table": when(is_invalid, "quarantine").otherwise("records"),
        }
    )
    writer = routed_df.write.option("partitionOverwriteMode", "dynamic")
    partition_dirs = [f"{target}/table={name}" for name in ("records", "quarantine")]
    with emptying_unwritten(
        lines_df.sparkSession, routed_df.drop("table").schema, partition_dirs
    ):
        writer.parquet(target, mode="overwrite", partitionBy="table")

    output_df = lines_df.sparkSession.read.schema(routed_df.schema).parquet(target)
    return IngestResult(
        records=filter_valid_records(
            output_df.filter(col("table") == "records").drop("table")
        ),
        quarantine=filter_invalid_lines(output_df.filter(col("table") == "quarantine")),
    )
