"""Helpers for joining results computed on narrow tables back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Build a document key that handles null or duplicate IDs and sorts by ID, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize with at most one file per core, for tables much smaller than the corpus."""
    return materialize(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a materialized (unique key, value) lookup table; unmatched rows get null.

    Returns the joined DataFrame and the new column's name, chosen to avoid existing columns.
    """
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_decision")
    renamed_lookup = broadcast_if_small(lookup.toDF(key_name, value_name))
    return (
        df.join(renamed_lookup, key == col(key_name), "left").drop(key_name),
        value_name,
    )


def without(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` against a materialized single-column table of keys."""
    key_name = unique_column_name(df, "_key")
    return df.join(
        broadcast_if_small(excluded_keys.toDF(key_name)), key == col(key_name), "anti"
    )
