"""Forecast each airport's hourly outbound traffic for the next day.

The forecast is the network-wide baseline for that hour multiplied by the airport's share of traffic.
Both are robust to capture outages: the baseline is a median across days, and each hour contributes
to the share only in proportion to its observed traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    median,
    timestamp_micros,
    try_divide,
    when,
)

from skytally.functions.text import clean_feed_value
from skytally.functions.time import HOUR, period_index
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import ORIGIN


@keeps_only_result
def backtest(flights: DataFrame) -> DataFrame:
    """Forecast the last UTC day in ``flights`` from earlier days and include the actual counts."""
    traffic = materialize(hourly_traffic(flights))
    last_day = traffic.agg(F.max("day")).first()[0] or 0
    valid_traffic = traffic.filter("airport_iata IS NOT NULL AND n_flights > 0")
    actuals = valid_traffic.filter(col("day") == last_day).drop("day")
    return (
        forecast(valid_traffic.filter(col("day") < last_day), last_day)
        .join(actuals, ["airport_iata", "hour"], "left")
        .select(
            "airport_iata",
            timestamp_micros((col("hour") + last_day * 24) * HOUR).alias("hour_ts"),
            coalesce("n_flights", lit(0)).alias("actual_flights"),
            "predicted_flights",
        )
    )


def hourly_traffic(flights: DataFrame) -> DataFrame:
    """Count distinct flights per origin (null if unknown), epoch ``day`` and UTC ``hour``."""
    hour_index = period_index("snapshot_ts", HOUR).alias("hour_no")
    counts = flights.groupBy(
        clean_feed_value(ORIGIN).alias("airport_iata"), hour_index
    ).agg(count_distinct("id").alias("n_flights"))
    return counts.selectExpr(
        "airport_iata",
        "floor(hour_no / 24) AS day",
        "pmod(hour_no, 24) AS hour",
        "n_flights",
    )


def forecast(
    history: DataFrame,
    target_day: int,
    half_life_days: float = 5,
    neighbour_weight: float = 0.15,
) -> DataFrame:
    """Return ``predicted_flights`` for all 24 hours of ``target_day`` at each airport in ``history``.

    When computing an airport's share, a day's weight halves every ``half_life_days``. The previous
    and next hours contribute with ``neighbour_weight``, since flights run early and late.
    """
    recency_weight = F.pow(0.5, (target_day - col("day")) / half_life_days)
    hour_weight = when(col("shift") == 0, 1.0).otherwise(neighbour_weight)

    def sum_weighted_traffic(output_col: str, *keys: str) -> DataFrame:
        return (
            history.withColumn("shift", expr("explode(array(-1, 0, 1))"))
            .groupBy(*keys, expr("pmod(hour + shift, 24) AS hour"))
            .agg(
                F.sum(recency_weight * hour_weight * col("n_flights")).alias(output_col)
            )
        )

    baseline = (
        history.groupBy("day", "hour")
        .agg(F.sum("n_flights").alias("total"))
        .groupBy("hour")
        .agg(median("total").alias("usual"))
    )
    predicted = coalesce(col("usual") * try_divide("own", "all"), lit(0.0))
    return (
        history.select("airport_iata")
        .distinct()
        .withColumn("hour", expr("explode(sequence(0L, 23L))"))
        .join(
            sum_weighted_traffic("own", "airport_iata"),
            ["airport_iata", "hour"],
            "left",
        )
        .join(sum_weighted_traffic("all").join(baseline, "hour"), "hour", "left")
        .select("airport_iata", "hour", predicted.alias("predicted_flights"))
    )
