"""Select the top-N, maximum or latest rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, row_number, struct

from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each ``by`` group, or overall if ``by`` is empty.

    Spark applies the limit within each input partition before the shuffle, so large groups do not
    cause skew.
    """
    if not by and not rank_as:
        return df.orderBy(*order_by).limit(n)
    rank_col = rank_as or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").drop("_rank")


def rows_at_max(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the maximum ``value_col`` in each ``by`` group, ignoring nulls.

    The maxima are joined back to ``df``, so tied rows stay distributed across the cluster however
    many there are. ``among`` is a cheaper source of the same maxima, such as a stored summary.
    """
    source = df if among is None else among
    maxima = materialize(
        source.groupBy(*by)
        .agg(F.max(value_col).alias(value_col))
        .dropna(subset=[value_col])
    )
    # Plain equality would make Spark infer a not-null filter and evaluate a derived column twice.
    join_conditions = [df[name].eqNullSafe(maxima[name]) for name in (*by, value_col)]
    return df.join(broadcast_if_small(maxima), join_conditions, "left_semi")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``order_by`` per key, plus any additional aggregates.

    Tied rows must be exact duplicates. Partial aggregation reduces a hot key to one row per
    partition before the shuffle.
    """
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    if len(order_by) == 1 and set(value_dtypes.values()) <= {
        "bigint",
        "double",
        "timestamp",
    }:
        # Fixed-width columns allow hash aggregation, whereas a struct forces sort aggregation.
        latest_aggs = [
            expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_dtypes
        ]
        columns = df.columns
    else:
        latest_aggs = [max_by(struct(*value_dtypes), expr(sort_key)).alias("_latest")]
        columns = [
            f"_latest.{name}" if name in value_dtypes else name for name in df.columns
        ]
    grouped = df.groupBy(*keys).agg(*latest_aggs, *aggregates)
    return grouped.select(*columns, *grouped.columns[len(keys) + len(latest_aggs) :])
