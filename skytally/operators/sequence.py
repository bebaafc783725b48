"""Lag and lead window operations that avoid sorting an entire key or table in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from skytally.functions.time import DAY, period_index
from skytally.operators.ranking import top_n
from skytally.runtime.scratch import materialize

_TIMELINE_PERIOD = 7 * DAY


def with_timeline_columns(
    snapshots: DataFrame,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns to a table that has one row per ``snapshot_ts``.

    ``build_columns`` receives a time-ordered window and may read up to ``lookback`` preceding rows.
    The window is partitioned by week. Each week's trailing rows are replicated to all later weeks,
    so the result matches a global window regardless of gaps in the timeline.
    """
    source_period = period_index("snapshot_ts", _TIMELINE_PERIOD)
    df = materialize(snapshots.withColumn("_period", source_period))
    last_period = df.agg(F.max("_period")).first()[0] or 0
    trailing = top_n(
        df.filter(source_period < last_period),
        lookback,
        [desc("snapshot_ts")],
        ["_period"],
    )
    replicated = trailing.withColumn(
        "_period", explode(sequence(source_period + 1, lit(last_period)))
    )
    return (
        df.unionByName(replicated)
        .withColumns(
            build_columns(Window.partitionBy("_period").orderBy("snapshot_ts"))
        )
        .filter(col("_period") == source_period)
        .drop("_period")
    )


def with_next_row(
    df: DataFrame, key: str, time: str, tie_break: str, values: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with ``values`` from the key's next row, or null for its last row.

    ``time`` is a capture time. ``lead`` is first computed within each capture, then across captures
    using only the first and last row of each. This spreads a skewed key over as many tasks as there
    are captures.
    """
    lead_values = lead(struct(*values))
    capture_window = Window.partitionBy(key, time).orderBy(tie_break)
    with_next = df.withColumns(
        {
            "next": lead_values.over(capture_window),
            "_first": row_number().over(capture_window) == 1,
        }
    )
    # Interior rows are already resolved. A window partition for each avoids a second input scan.
    is_interior = ~col("_first") & col("next").isNotNull()
    boundary_window = Window.partitionBy(
        key, when(is_interior, struct(time, tie_break))
    )
    next_row = coalesce(
        "next", lead_values.over(boundary_window.orderBy(time, tie_break))
    )
    return with_next.withColumn("next", next_row).drop("_first")
