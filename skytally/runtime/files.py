"""Helpers for directory listings and small state files on any Hadoop-compatible file system."""

import re
import secrets
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MAX_PARALLEL_OPENS = 16


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_file_version(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return ``(uri, size, modification time)`` for a percent-encoded URI, to detect rewrites."""
    file_system, path = resolve_hadoop_path(spark, unquote(uri))
    status = file_system.getFileStatus(path)
    return uri, status.getLen(), status.getModificationTime()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return one path that matches a glob pattern, or ``None`` if there is no match."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[0].getPath().toString() if matches else None


def to_literal_path(uri: str) -> str:
    """Decode a percent-encoded URI and escape glob characters so Spark reads it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def group_by_header(
    spark: SparkSession, locations: Sequence[str]
) -> dict[str, list[str]]:
    """Group the text files under ``locations`` by header, reading only each file's first line."""
    hadoop = spark._jvm.org.apache.hadoop
    java_io = spark._jvm.java.io
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    path_cls = hadoop.fs.Path
    stream_reader_cls = java_io.InputStreamReader
    buffered_reader_cls = java_io.BufferedReader

    def read_header(uri: str) -> str:
        path = path_cls(unquote(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        decompressed_stream = codec.createInputStream(stream) if codec else stream
        with closing(
            buffered_reader_cls(stream_reader_cls(decompressed_stream, "UTF-8"))
        ) as reader:
            return (reader.readLine() or "").removeprefix("\ufeff")

    text_df = spark.read.option("recursiveFileLookup", True).text(list(locations))
    uris = sorted(text_df.inputFiles())
    paths_by_header = {}
    with ThreadPoolExecutor(_MAX_PARALLEL_OPENS) as pool:
        for uri, header in zip(uris, pool.map(read_header, uris)):
            paths_by_header.setdefault(header, []).append(to_literal_path(uri))
    return paths_by_header


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def isolated_commit_options() -> dict[str, int]:
    """Return writer options that give an append its own temporary commit directory.

    By default, all writes to a path share one directory, so the next append would commit any
    files left there by a killed application.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)}
