"""Fixed-schema Parquet tables and their write operations.

Tables are plain directories that any Parquet reader can open. Each supports one writer at a time.

An overwrite deletes old files before the new ones are committed. This is safe when the job can
recompute the rows, but not when they were derived from the old files. Such changes are first staged
in a journal directory next to the table, so the next writer can complete them after a failure.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    raise_error,
    xxhash64,
)
from pyspark.sql.types import StructType

from skytally.functions.time import format_utc, utc_day
from skytally.runtime import files
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.schemas import BINARY, DATE, DOUBLE, FLOAT, enforce_schema
from skytally.session import LISTING_THRESHOLD_KEY, DEFAULT_SPARK_CONF

DAY_PARTITION_COLUMN = "tech_day"

# Default number of buckets per day. Aim for at most a few hundred MB per bucket.
DEFAULT_NUM_BUCKETS = 4

_BUCKET_PARTITION_COLUMN = "bucket"
_RUN_PARTITION_COLUMN = "run"
_SLICES_PER_DAY = 4


class _Journal:
    """A write-ahead journal holding a change's staged rows and a pending/done marker file."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.path = f"{table_path}.journal"

    def due(self) -> str | None:
        """Return the pending change's metadata, or None if no change is pending."""
        return files.read_text(self.spark, f"{self.path}/_due")

    def require_settled(self) -> None:
        if self.due() is not None:
            raise RuntimeError(
                f"{self.path} holds an unfinished change; call recover() first"
            )

    def mark_due(self, metadata: str = "") -> None:
        files.write_text(self.spark, f"{self.path}/_draft", metadata)
        files.rename(self.spark, f"{self.path}/_draft", f"{self.path}/_due")

    def mark_done(self) -> None:
        files.rename(self.spark, f"{self.path}/_due", f"{self.path}/_done")


class Table:
    """An unpartitioned table that is always fully overwritten, such as a lookup or a report."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._journal = _Journal(spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        source_path = self.path if self._journal.due() is None else self._journal.path
        return _scan(self.spark, self.schema, files.glob(self.spark, source_path))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        df = enforce_schema(df, self.schema).hint(
            "rebalance", *_get_deterministic_columns(self.schema)
        )
        self.recover()
        df.write.parquet(self.path, mode="overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table via the journal, so ``df`` may be derived from this table."""
        self._journal.require_settled()
        enforce_schema(df, self.schema).write.parquet(
            self._journal.path, mode="overwrite"
        )
        self._journal.mark_due()
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before reading rows to rewrite them."""
        if self._journal.due() is not None:
            self.read().write.parquet(self.path, mode="overwrite")
            self._journal.mark_done()


class DailyTable:
    """A table partitioned by the UTC day of ``time_column``, which is a timestamp or a date.

    With ``bucket_by``, each day is hash-partitioned on that column into ``n_buckets`` buckets, and
    a change reads and rewrites only its keys' buckets. A table's bucket count must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        bucket_by: str | None = None,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.time_column = time_column
        self._bucket_by = bucket_by
        self._journal = _Journal(spark, self.path)
        self._folder_keys = {DAY_PARTITION_COLUMN: self._day()}
        if bucket_by:
            self._folder_keys[_BUCKET_PARTITION_COLUMN] = pmod(
                xxhash64(bucket_by), lit(n_buckets)
            )

    def read(
        self, days: Collection[date] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given days (all by default), pruned to the buckets of ``keys`` if provided.

        Files in pruned partitions are not listed.
        """
        return self._scan(self._current_folders(days, keys).values())

    def days(self) -> set[date]:
        """Return the days that have a partition."""
        paths_by_day = list_day_partitions(
            self.spark, f"{self.path}/{DAY_PARTITION_COLUMN}=*"
        )
        return paths_by_day.keys() | set(
            map(_parse_partition_date, self._folders_due())
        )

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct days in ``df``. One row per day is small enough to collect."""
        return {day for (day,) in df.select(self._day()).distinct().collect()}

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: repeating the call writes duplicates."""
        self.recover()
        self._write(self._balanced(df), self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self.overwrite_days(df, self.days())

    def overwrite_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others within ``days``."""
        self.recover()
        self._overwrite_folders(df, self._folders(self.path, days).values())

    def replace(
        self, df: DataFrame, keys: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Delete the existing rows that match ``keys`` and insert ``df``.

        ``days`` limits the search for matches. If nothing matches, ``df`` is appended. Otherwise,
        all affected partitions are rewritten atomically. In either case, retrying the call after
        a failure completes the operation.
        """
        df = enforce_schema(df, self.schema)
        self.recover()
        candidate_partitions, stale_partitions = (
            self._current_folders(days, keys),
            set(),
        )
        if candidate_partitions:
            keys = broadcast_if_small(keys)
            stale_partitions = self._folders_of(
                self._scan(candidate_partitions.values()).join(
                    keys, keys.columns, "semi"
                )
            )
        if not stale_partitions:
            self.append(df)
            return

        journal_path = self._journal.path
        unmatched_df = self._scan(
            [candidate_partitions[name] for name in stale_partitions]
        ).join(keys, keys.columns, "anti")
        self._write(
            self._balanced(df.unionByName(unmatched_df)), journal_path, "overwrite"
        )
        insert_only_partitions = self._folders(journal_path).keys() - stale_partitions
        existing_partitions = self._folders(
            self.path, set(map(_parse_partition_date, insert_only_partitions))
        )
        if paths_to_copy := [
            existing_partitions[name]
            for name in insert_only_partitions & existing_partitions.keys()
        ]:
            self._write(self._scan(paths_to_copy), journal_path, "append")
        self._journal.mark_due(" ".join(stale_partitions | insert_only_partitions))
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted change. Call this before reading rows to replace them."""
        if pending_partitions := self._folders_due():
            staged_partitions = self._folders(self._journal.path)
            self._write(
                self._scan(staged_partitions.values()),
                self.path,
                "overwrite",
                only_written=True,
            )
            paths_to_truncate = [
                f"{self.path}/{name}"
                for name in pending_partitions - staged_partitions.keys()
            ]
            _truncate_partitions(self.spark, self.schema, paths_to_truncate)
            self._journal.mark_done()

    def _day(self) -> Column:
        is_date = self.schema[self.time_column].dataType == DATE
        day = col(self.time_column) if is_date else utc_day(self.time_column)
        return coalesce(
            day, raise_error(f"a row without {self.time_column} has no folder")
        )

    def _folders_due(self) -> set[str]:
        return set((self._journal.due() or "").split())

    def _folders_of(self, df: DataFrame) -> set[str]:
        segments = [
            concat(lit(f"{name}="), expr) for name, expr in self._folder_keys.items()
        ]
        return {
            name
            for (name,) in df.select(concat_ws("/", *segments)).distinct().collect()
        }

    def _folders(
        self, root: str, days: Collection[date] | None = None
    ) -> dict[str, str]:
        """List leaf partitions for ``days`` (all by default), keyed by path relative to ``root``."""
        if days is not None and not days:
            return {}
        value_globs = (
            {DAY_PARTITION_COLUMN: "{" + ",".join(map(str, days)) + "}"} if days else {}
        )
        segments = [
            f"{name}={value_globs.get(name, '*')}" for name in self._folder_keys
        ]
        paths = files.glob(self.spark, "/".join([root, *segments]))
        return {"/".join(path.split("/")[-len(segments) :]): path for path in paths}

    def _current_folders(
        self, days: Collection[date] | None, keys: DataFrame | None
    ) -> dict[str, str]:
        """Resolve partition paths, using the journal for partitions with a pending change."""
        partitions = self._folders(self.path, days)
        if pending_partitions := self._folders_due():
            partitions = {
                name: partitions[name]
                for name in partitions.keys() - pending_partitions
            }
            partitions.update(self._folders(self._journal.path, days))
        if partitions and keys is not None and self._bucket_by in keys.columns:
            buckets = (
                keys.select(self._folder_keys[_BUCKET_PARTITION_COLUMN])
                .distinct()
                .collect()
            )
            suffixes = tuple(
                f"/{_BUCKET_PARTITION_COLUMN}={bucket}" for (bucket,) in buckets
            )
            return {
                name: path
                for name, path in partitions.items()
                if name.endswith(suffixes)
            }
        return partitions

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return _scan(self.spark, self.schema, sorted(folders))

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition's file count scales with its size.

        Each day is sliced by bucket or salt. AQE then coalesces or splits the slices by size.
        """
        salt = pmod(F.hash(*_get_deterministic_columns(self.schema)), _SLICES_PER_DAY)
        shuffle_keys = {
            DAY_PARTITION_COLUMN: self._day(),
            "_slice": self._folder_keys.get(_BUCKET_PARTITION_COLUMN, salt),
        }
        keyed_df = enforce_schema(df, self.schema).withColumns(shuffle_keys)
        return keyed_df.hint("rebalance", *shuffle_keys).drop(*shuffle_keys)

    def _overwrite_folders(
        self, df: DataFrame, paths_to_replace: Collection[str]
    ) -> None:
        with emptying_unwritten(self.spark, self.schema, paths_to_replace):
            self._write(self._balanced(df), self.path, "overwrite", only_written=True)

    def _write(
        self, df: DataFrame, root: str, mode: str, only_written: bool = False
    ) -> None:
        (
            df.withColumns(self._folder_keys)
            .sortWithinPartitions(
                *self._folder_keys, self._bucket_by or self.time_column
            )
            .write.options(**files.isolated_commit_options())
            .option("partitionOverwriteMode", "dynamic" if only_written else "static")
            .parquet(root, mode=mode, partitionBy=list(self._folder_keys))
        )


class RunTable(DailyTable):
    """A table partitioned by day and then by *run*, a single value of ``time_column``.

    A run is always fully recomputed, so replacing it needs no journal and affects no other run.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        super().__init__(spark, path, schema, time_column)
        self._folder_keys[_RUN_PARTITION_COLUMN] = format_utc(
            time_column, "'T'HHmmss.SSSSSS"
        )
        # With Spark's default threshold, every read would launch a listing job per day partition.
        if int(spark.conf.get(LISTING_THRESHOLD_KEY)) < int(
            DEFAULT_SPARK_CONF[LISTING_THRESHOLD_KEY]
        ):
            spark.conf.set(
                LISTING_THRESHOLD_KEY, DEFAULT_SPARK_CONF[LISTING_THRESHOLD_KEY]
            )

    def read(
        self, days: Collection[date] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        paths_by_day = list_day_partitions(
            self.spark, f"{self.path}/{DAY_PARTITION_COLUMN}=*"
        )
        return self._scan(
            [paths_by_day[day] for day in paths_by_day if days is None or day in days]
        )

    def replace(
        self, df: DataFrame, keys: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite the runs in ``keys`` with ``df``. The runs must fall within ``days``."""
        existing_partitions = self._folders(self.path, days)
        stale_partitions = (
            existing_partitions.keys() & self._folders_of(keys)
            if existing_partitions
            else ()
        )
        self._overwrite_folders(
            df, [existing_partitions[name] for name in stale_partitions]
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Repartition by run. Runs are small, so AQE would coalesce them into one write task."""
        n_partitions = get_shuffle_partitions(self.spark)
        return enforce_schema(df, self.schema).repartition(
            n_partitions, self.time_column
        )


@contextmanager
def emptying_unwritten(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> Iterator[None]:
    """Truncate any of ``folders`` left stale because the wrapped dynamic overwrite skipped them."""
    old_files = {
        folder: files.find_first_match(spark, f"{folder}/*") for folder in folders
    }
    yield
    paths_to_truncate = [
        folder
        for folder, file in old_files.items()
        if file and files.exists(spark, file)
    ]
    _truncate_partitions(spark, schema, paths_to_truncate)


def list_day_partitions(spark: SparkSession, pattern: str) -> dict[date, str]:
    """Return the paths matching ``pattern``, keyed by the date after the last ``=``."""
    paths = files.glob(spark, pattern)
    return {date.fromisoformat(path.rpartition("=")[2]): path for path in paths}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer eliminates from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def _parse_partition_date(folder_name: str) -> date:
    return date.fromisoformat(
        folder_name.partition("/")[0].removeprefix(f"{DAY_PARTITION_COLUMN}=")
    )


def _truncate_partitions(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> None:
    for folder in folders:
        create_empty_df(spark, schema).write.parquet(folder, mode="overwrite")


def _scan(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def _get_deterministic_columns(schema: StructType) -> list[str]:
    """Return columns that are safe shuffle keys. Float sums and sketches may differ on task retry."""
    return [
        field.name for field in schema if field.dataType not in (FLOAT, DOUBLE, BINARY)
    ]
