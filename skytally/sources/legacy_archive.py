"""Import archives in the legacy layout, where capture times are encoded only in folder names.

    tech_year=2024/tech_month=2024-1/tech_day=2024-1-2/flights202412130257.csv/part-*.csv

The date is followed by the unpadded hour, minute, second and hundredths in local time, so names are
ambiguous: the one above could be 1:30:25.07, 13:00:02.57 or several others. A capture is taken
seconds after the positions it contains, so ``position_time`` is used to resolve the ambiguity.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    from_utc_timestamp,
    greatest,
    isnull,
    lit,
    lpad,
    min_by,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    rlike,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from skytally.functions.time import HOUR
from skytally.runtime import files
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize
from skytally.schemas import FEED_FIELDS, STRING, build_schema
from skytally.sources.feed import with_capture_metadata
from skytally.sources.raw_zone import (
    parse_header,
    read_raw_zone,
    snapshot_id,
    write_raw_zone,
)
from skytally.storage.tables import create_empty_df

# Maps column names found in legacy headers to their current names.
LEGACY_COLUMN_MAPPING = {"number": "flight_number", "time": "position_time"}

_DAY_PARTITION_GLOB = "tech_year=*/tech_month=*/tech_day=*"
_CAPTURE_GLOB = "flights*.csv"
_FOLDER_NAME_PATTERN = r"^tech_day=(\d{4})-(\d\d?)-(\d\d?)/flights\1\2\3(\d{4,8})\.csv$"

# Match an unpadded one-digit or two-digit number.
_UNPADDED_NUMBER_PATTERNS = (r"(\d)", r"([1-9]\d)")

# A capture can only precede its positions through clock skew, so penalize that gap by this factor.
_EARLY_PENALTY = 100


def import_legacy_archive(
    spark: SparkSession,
    legacy_root: str,
    raw_zone: str,
    time_zone: str = "UTC",
    column_mapping: Mapping[str, str] = LEGACY_COLUMN_MAPPING,
) -> DataFrame:
    """Copy a legacy archive into the raw zone and return the ``infer_capture_times`` report.

    ``time_zone`` is the time zone of the machine that wrote the archive. Folders with unparseable
    names are reported but not imported. The import is idempotent and never modifies the source.
    """
    records = read_legacy_archive(spark, legacy_root, column_mapping)
    report = materialize(infer_capture_times(records, time_zone))
    capture_times = broadcast_if_small(
        report.select("legacy_folder", "snapshot_ts").dropna()
    )
    timestamped_records = records.join(capture_times, "legacy_folder").drop(
        "legacy_folder"
    )
    write_raw_zone(
        with_capture_metadata(timestamped_records, col("snapshot_ts")), raw_zone
    )
    return report


def with_archived_row_counts(report: DataFrame, raw_zone: str) -> DataFrame:
    """Add each capture's current raw zone row count to an import report."""
    archived = read_raw_zone(report.sparkSession, raw_zone)
    counts = archived.groupBy("snapshot_id").agg(count("*").alias("n_archived"))
    report_with_counts = report.join(counts, "snapshot_id", "left").fillna(
        0, ["n_archived"]
    )
    return report_with_counts.select(*report.columns, "n_archived")


def read_legacy_archive(
    spark: SparkSession,
    root: str,
    column_mapping: Mapping[str, str] = LEGACY_COLUMN_MAPPING,
) -> DataFrame:
    """Read a legacy archive as typed records with a ``legacy_folder`` column.

    Columns are resolved from each file's header. Missing columns are null, and columns outside
    the feed schema remain strings.
    """
    day_paths = files.glob(spark, f"{root}/{_DAY_PARTITION_GLOB}")
    has_captures = any(
        files.find_first_match(spark, f"{path}/{_CAPTURE_GLOB}") for path in day_paths
    )
    capture_globs = [f"{root}/{_DAY_PARTITION_GLOB}/{_CAPTURE_GLOB}"]
    paths_by_header = (
        files.group_by_header(spark, capture_globs) if has_captures else {}
    )
    folder = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)

    column_types = dict.fromkeys([*FEED_FIELDS.names, "legacy_folder"], STRING)
    raw_df = create_empty_df(spark, build_schema(**column_types))
    for header in filter(None, paths_by_header):
        file_schema = build_schema(
            **{column_mapping.get(name, name): STRING for name in parse_header(header)}
        )
        group_df = spark.read.csv(
            paths_by_header[header], file_schema, sep=";", header=True, multiLine=True
        )
        raw_df = raw_df.unionByName(
            group_df.withColumn("legacy_folder", folder), allowMissingColumns=True
        )
    return raw_df.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in FEED_FIELDS}
    )


def infer_capture_times(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Infer one ``snapshot_ts`` per legacy folder and record the method used in ``dated_by``.

    ``name``: only one candidate timestamp. ``positions``: chosen from several by position time.
    ``guess``: no position times, so the earliest was used. ``nothing``: the name is unparseable.
    """
    folder_stats = records.groupBy("legacy_folder").agg(
        count("*").alias("n_rows"),
        percentile_approx("position_time", 0.9).alias("measured"),
    )
    split_patterns = [
        f"^{''.join(parts)}$" for parts in product(_UNPADDED_NUMBER_PATTERNS, repeat=4)
    ]
    candidates = (
        folder_stats.withColumn("split", explode(lit(split_patterns)))
        .withColumn("reading", _parse_folder_timestamp(col("split"), time_zone))
        .withColumn(
            "reading",
            explode(array("reading", _dst_overlap_timestamp("reading", time_zone))),
        )
    )
    delay = col("reading").cast("double") - col("measured")
    sort_key = struct(
        isnull("reading"), greatest(delay, -delay * _EARLY_PENALTY), "reading"
    )
    dated_by = expr("""CASE WHEN count(reading) = 0 THEN 'nothing'
                WHEN count(reading) = 1 THEN 'name'
                WHEN count(measured) = 0 THEN 'guess'
                ELSE 'positions' END AS dated_by""")
    return (
        candidates.groupBy("legacy_folder", "n_rows")
        .agg(min_by("reading", sort_key).alias("snapshot_ts"), dated_by)
        .withColumn("snapshot_id", snapshot_id())
        .select("legacy_folder", "snapshot_ts", "snapshot_id", "dated_by", "n_rows")
    )


def _parse_folder_timestamp(split_pattern: Column, time_zone: str) -> Column:
    """Parse a folder name into a timestamp using ``split_pattern``, or return null if invalid."""
    day = regexp_replace("legacy_folder", _FOLDER_NAME_PATTERN, "$1-$2-$3")
    time_digits = regexp_extract("legacy_folder", _FOLDER_NAME_PATTERN, 4)
    time = regexp_replace(time_digits, split_pattern, lit("$1:$2:$3"))
    hundredths = lpad(regexp_replace(time_digits, split_pattern, lit("$4")), 2, "0")
    timestamp_str = format_string("%s %s.%s %s", day, time, hundredths, lit(time_zone))
    return when(rlike(time_digits, split_pattern), timestamp_str.try_cast("timestamp"))


def _dst_overlap_timestamp(time_column: str, time_zone: str) -> Column:
    """Return the later timestamp with the same local time during a DST overlap, otherwise null."""
    later = timestamp_micros(unix_micros(time_column) + HOUR)
    same_local_time = from_utc_timestamp(later, time_zone) == from_utc_timestamp(
        time_column, time_zone
    )
    return when(same_local_time, later)
