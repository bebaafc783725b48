"""Validate incoming feed files and load them into a staging table, all-or-nothing per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.types import StructType

from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import FEED_FIELDS, FEED_LINES_SCHEMA, build_schema, select_fields
from skytally.sources.feed import parse_feed_lines, filter_valid_records
from skytally.storage.tables import DailyTable

_LINEAGE_FIELDS = select_fields(
    FEED_LINES_SCHEMA, "line_id", "file_name", "snapshot_ts", "received_ts"
)
_FILE_DAYS_SCHEMA = select_fields(FEED_LINES_SCHEMA, "file_name", "snapshot_ts")


class SchemaValidator:
    """Requires every line to be a valid record with a non-null id. Empty lines are ignored."""

    def __init__(
        self, spark: SparkSession, path: str, fields: StructType = FEED_FIELDS
    ):
        self.fields = fields
        self.table = DailyTable(
            spark, path, build_schema(_LINEAGE_FIELDS, fields), "snapshot_ts"
        )
        self._file_days = DailyTable(
            spark, f"{self.table.path}.files", _FILE_DAYS_SCHEMA, "snapshot_ts"
        )

    @keeps_only_result
    def load(self, lines: DataFrame) -> DataFrame:
        """Stage the files whose lines all pass validation, and return a per-file report.

        A file replaces any rows previously staged under its name, even if it is rejected. Lines
        are parsed once, and a small file-to-day index limits reads to the affected partitions.
        """
        is_non_empty = col("payload") != ""
        is_invalid = is_non_empty & expr("reason IS NOT NULL OR id IS NULL")
        flags = {"_counted": is_non_empty, "_unfit": is_invalid}
        parsed = parse_feed_lines(lines, self.fields).withColumns(flags)
        parsed = materialize(parsed.drop("payload"))
        file_report = materialize(
            parsed.groupBy("file_name").agg(
                count_if("_counted").alias("n_lines"),
                count_if("_unfit").alias("n_unfit"),
                F.min(when(col("_unfit"), col("line_id"))).alias("first_unfit_line"),
                (count_if("_unfit") == 0).alias("accepted"),
            )
        )
        file_names = broadcast_if_small(file_report.select("file_name"))
        rejected_files = broadcast_if_small(
            file_report.filter("NOT accepted").select("file_name")
        )
        records = filter_valid_records(
            parsed.join(rejected_files, "file_name", "anti")
        ).drop(*flags)

        self._file_days.append(records.select(*_FILE_DAYS_SCHEMA.names).distinct())
        affected_days = self.table.days_of(
            self._file_days.read().join(file_names, "file_name", "semi")
        )
        self.table.replace(records, file_names, affected_days)

        staged_counts = (
            self.table.read(affected_days)
            .groupBy("file_name")
            .agg(count("*").alias("n_staged"))
        )
        return file_report.join(staged_counts, "file_name", "left").fillna(
            0, ["n_staged"]
        )
