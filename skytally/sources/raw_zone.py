"""Read and write the raw zone: uncleaned snapshots stored as CSV, one partition per snapshot.

    tech_year=2024/tech_month=2024-01/tech_day=2024-01-02/snapshot_id=20240102140031250/*.csv

Partition values are in UTC and zero-padded, so they sort chronologically.
"""

import csv
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    raise_error,
    substring_index,
    year,
)
from pyspark.sql.types import StructType

from skytally.functions.time import format_utc, utc_day
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.files import group_by_header, isolated_commit_options
from skytally.runtime.scratch import materialize, scratch_scope
from skytally.schemas import FLIGHTS_SCHEMA, INT, STRING, build_schema
from skytally.storage.tables import list_day_partitions, create_empty_df

PARTITION_FIELDS = build_schema(
    tech_year=INT, tech_month=STRING, tech_day=STRING, snapshot_id=STRING
)

# These options round-trip every value, including surrounding whitespace, all kinds of line breaks
# and microseconds. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Only the writer needs this pattern. Spark reads ISO timestamps faster without one.
_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Minimum and maximum target rows per slice of a large snapshot (about 10 MB and 400 MB).
_SMALLEST_SLICE = 50_000
_MAX_ROWS_PER_SLICE = 2_000_000
_SLICES_PER_CORE = 4


def snapshot_id(snapshot_ts: Column | str = "snapshot_ts") -> Column:
    """Return a snapshot's partition value: its UTC capture time with millisecond precision."""
    return format_utc(snapshot_ts, "yyyyMMddHHmmssSSS")


@scratch_scope()
def write_raw_zone(
    flights: DataFrame,
    root: str,
    *,
    one_file_per_snapshot: bool = False,
    append: bool = False,
) -> None:
    """Write whole snapshots, overwriting only their partitions, or appending if ``append`` is set.

    Small snapshots get one file and large ones are split across tasks. ``one_file_per_snapshot``
    disables splitting; use it when consumers need a single file and each snapshot fits in one task.
    Extra columns are written after the standard ones.
    """
    extra_columns = [
        name
        for name in flights.columns
        if name not in FLIGHTS_SCHEMA.names + PARTITION_FIELDS.names
    ]
    snapshot_key = coalesce(
        snapshot_id(), raise_error("a record without snapshot_ts has no folder")
    )
    df = flights.select(*FLIGHTS_SCHEMA.names, *extra_columns)
    df = (
        df.repartition(snapshot_key)
        if one_file_per_snapshot
        else repartition_for_write(df)
    )

    day = utc_day("snapshot_ts")
    partition_columns = {
        "tech_year": year(day),
        "tech_month": substring_index(day.cast("string"), "-", 2),
        "tech_day": day.cast("string"),
        "snapshot_id": snapshot_key,
    }
    options = {
        **_CSV_OPTIONS,
        **isolated_commit_options(),
        "timestampFormat": _TIMESTAMP_PATTERN,
    }
    if one_file_per_snapshot:
        options["maxRecordsPerFile"] = 0
    writer = df.withColumns(partition_columns).write.options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*PARTITION_FIELDS.names).csv(
        root, mode="append" if append else "overwrite"
    )


def read_raw_zone(
    spark: SparkSession,
    root: str,
    first_day: date | None = None,
    last_day: date | None = None,
    schema: StructType = FLIGHTS_SCHEMA,
) -> DataFrame:
    """Read records and their partition columns from ``first_day`` to ``last_day`` inclusive.

    Partitions outside the range are neither listed nor read. Columns are matched to ``schema`` by
    each file's header, and missing columns are null. A malformed record fails the read.
    """
    paths_by_day = list_day_partitions(
        spark, f"{root}/tech_year=*/tech_month=*/tech_day=*"
    )
    start = first_day or date.min
    end = last_day or date.max
    day_paths = [path for day, path in paths_by_day.items() if start <= day <= end]
    paths_by_header = group_by_header(spark, day_paths) if day_paths else {}
    # An empty field is always read as null. The default nullValue would also match empty strings,
    # so use a random sentinel that cannot collide with an archived value.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "basePath": root,
    }
    column_types = {field.name: field.dataType for field in schema}

    records = create_empty_df(spark, build_schema(schema, PARTITION_FIELDS))
    for header in filter(None, paths_by_header):
        file_schema = build_schema(
            **{name: column_types.get(name, STRING) for name in parse_header(header)}
        )
        reader = spark.read.schema(build_schema(file_schema, PARTITION_FIELDS)).options(
            **options, mode="FAILFAST"
        )
        group_df = reader.csv(
            day_paths if len(paths_by_header) == 1 else paths_by_header[header]
        )
        records = records.unionByName(group_df, allowMissingColumns=True)
    return records.select(*schema.names, *PARTITION_FIELDS.names)


def parse_header(header: str) -> list[str]:
    return next(csv.reader([header], delimiter=_CSV_OPTIONS["sep"]))


def raw_zone_inventory(archived: DataFrame) -> DataFrame:
    """Count the rows and distinct flights in each snapshot partition."""
    return archived.groupBy(*PARTITION_FIELDS.names).agg(
        count("*").alias("n_rows"), count_distinct("id").alias("n_flights")
    )


def repartition_for_write(flights: DataFrame) -> DataFrame:
    """Repartition by snapshot, salting large snapshots to avoid skewed write tasks.

    Computing snapshot sizes costs a single-column scan. The partition count is set explicitly:
    AQE coalesces by bytes and would make one task write hundreds of small snapshot files.
    """
    row_counts = materialize(flights.groupBy("snapshot_ts").agg(count("*").alias("n")))
    n_snapshots, total_rows, max_rows = row_counts.selectExpr(
        "count(*)", "nvl(sum(n), 0)", "nvl(max(n), 0)"
    ).first()
    n_cores = flights.sparkSession.sparkContext.defaultParallelism
    rows_per_slice = min(
        max(total_rows // (_SLICES_PER_CORE * n_cores), _SMALLEST_SLICE),
        _MAX_ROWS_PER_SLICE,
    )
    n_partitions = max(total_rows // rows_per_slice, min(n_snapshots, n_cores), 1)
    if max_rows <= rows_per_slice:
        return flights.repartition(n_partitions, "snapshot_ts")
    slice_counts = row_counts.selectExpr(
        "snapshot_ts", f"ceil(n / {rows_per_slice}) AS _slices"
    )
    # The input partition ID is stable across retries and spreads duplicate records over slices.
    salt = expr("pmod(hash(record_id) % _slices + spark_partition_id(), _slices)")
    return (
        flights.join(broadcast_if_small(slice_counts), "snapshot_ts", "left")
        .withColumn("_slice", salt)
        .repartition(n_partitions, "snapshot_ts", "_slice")
        .select(*flights.columns)
    )
