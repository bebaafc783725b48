"""Joins for selective key lookups in a large history, and for keys skewed on both sides."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    xxhash64,
)

from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.runtime.scratch import materialize

TILE_ROWS = 1000

# Tiles vary in cost, so run several tasks per core to balance the load.
_TASKS_PER_PARTITION = 4

_MAX_RANGES = 24
_MAX_PREFIX_LENGTH = 17


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, a DataFrame whose only column is the join key.

    A few range predicates covering the keys are pushed down to the scan. When keys increase over
    time, as capture times and flight ids do, this lets the scan skip unrelated row groups.
    """
    (key_col,) = keys.columns
    predicates = [
        col(key_col).between(*bounds) for bounds in _compute_covering_ranges(keys)
    ]
    in_range = df.filter(reduce(or_, predicates, lit(False)))
    return in_range.join(broadcast_if_small(keys), key_col, "semi").select(*df.columns)


def _compute_covering_ranges(keys: DataFrame) -> list[tuple[Column, Column]]:
    """Return (min, max) bounds per key prefix, so that outliers do not widen other ranges.

    Uses the longest prefix whose approximate distinct count is at most ``_MAX_RANGES``.
    """
    ((key_col, dtype),) = keys.dtypes
    # Collect timestamps as epoch microseconds; Python would convert them to ambiguous local times.
    key_expr = f"unix_micros({key_col})" if dtype == "timestamp" else key_col
    prefixes = [
        f"left(string({key_expr}), {length})"
        for length in range(_MAX_PREFIX_LENGTH + 1)
    ]
    counts = keys.selectExpr(
        *[f"approx_count_distinct({prefix}, 0.2)" for prefix in prefixes]
    )
    prefix = [p for p, count in zip(prefixes, counts.first()) if count <= _MAX_RANGES][
        -1
    ]
    ranges = keys.groupBy(expr(prefix)).agg(
        expr(f"min({key_expr})"), expr(f"max({key_expr})")
    )

    def to_literal(bound: object) -> Column:
        return timestamp_micros(lit(bound)) if dtype == "timestamp" else lit(bound)

    return [
        (to_literal(lower), to_literal(upper)) for _, lower, upper in ranges.collect()
    ]


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted inner equi-join on keys that may be skewed on either side.

    Adaptive query execution detects skew by input size, so it misses keys where a few thousand rows
    produce millions of matches. Each side of such a key is salted into slices of about
    ``tile_rows`` rows, and each pair of slices (a tile) becomes a separate join key. The partition
    count is fixed, as Spark would otherwise broadcast or coalesce tiles that are small in bytes.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, lit("left").alias("_side")).union(
        right.select(*keys, lit("right"))
    )
    slice_counts = [
        ceil(count_if(col("_side") == side) / tile_rows)
        .cast("int")
        .alias(f"_{side}_slices")
        for side in ("left", "right")
    ]
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(*slice_counts)
        .filter("greatest(_left_slices, _right_slices) > 1")
    )
    skew_lookup = broadcast_if_small(materialize(skewed_keys))
    salted_keys = [*keys, "_left_slice", "_right_slice"]
    n_partitions = _TASKS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_slices, n_other_slices = [
            greatest(f"_{side}_slices", lit(1)) for side in (this_side, other_side)
        ]
        return (
            df.join(skew_lookup, keys, "left")
            .withColumn(
                f"_{this_side}_slice", pmod(xxhash64(*df.columns), n_slices).cast("int")
            )
            .withColumn(
                f"_{other_side}_slice", explode(sequence(lit(0), n_other_slices - 1))
            )
            .drop("_left_slices", "_right_slices")
            .repartition(n_partitions, *salted_keys)
        )

    build_side = add_salt(right, "right", "left").hint("shuffle_hash")
    return (
        add_salt(left, "left", "right")
        .join(build_side, salted_keys)
        .drop("_left_slice", "_right_slice")
    )
