"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skytally.runtime import files
from skytally.runtime.parallel import run_in_parallel

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    scratch_dir = (
        f"{_get_checkpoint_root(spark).rstrip('/')}/skytally-{uuid.uuid4().hex}"
    )
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    scoped_dirs = _scope_resources.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(path)
    else:
        scoped_dirs.append((file_system, path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long jobs."""
    scoped_dirs: list = []
    token = _scope_resources.set(scoped_dirs)
    try:
        yield
    finally:
        _scope_resources.reset(token)
        for file_system, path in scoped_dirs:
            file_system.delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the copy.

    This truncates the lineage and lets several plans reuse the result. It also gives the optimizer
    accurate size statistics, which it needs to choose a join strategy before any shuffle.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to materialize its result and delete its other scratch data on return."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper


def materialize_all(
    spark: SparkSession, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    return dict(
        zip(dfs_by_name, run_in_parallel(spark, dfs_by_name.values(), materialize))
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()
