"""Predict the minutes remaining until an airborne flight is observed on the ground."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    desc,
    expr,
    lit,
    percentile,
    radians,
    sqrt,
    when,
    width_bucket,
)

from skytally.functions.geo import (
    POSITION,
    bearing,
    great_circle_km,
    is_valid_coordinate,
)
from skytally.functions.time import timestamp_literal, minutes_between
from skytally.operators.cleaning import active_flights
from skytally.operators.enrich import (
    DESTINATION_POINT,
    ORIGIN_POINT,
    deduplicate_airports,
    with_airports,
)
from skytally.operators.sightings import SIGHTING_KEY, sightings
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import ROUTE

_INPUT_COLUMNS = (
    *ROUTE,
    *POSITION,
    "altitude",
    "ground_speed",
    "vertical_speed",
    "heading",
)


@dataclass(frozen=True)
class RemainingTimeModel:
    """A regression tree and the median remaining time for each leaf prediction (``situation``)."""

    tree: DecisionTreeRegressionModel
    medians: DataFrame


@keeps_only_result
def backtest(
    flights: DataFrame, airports: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on flights that landed before ``train_before``, and predict all later examples."""
    labelled = materialize(build_labelled_examples(flights))
    is_training = col("landed") < timestamp_literal(train_before)
    model = fit(labelled.filter(is_training), airports)
    predictions = predict(model, labelled.filter(~is_training), airports)
    return predictions.select(*SIGHTING_KEY, "actual_minutes", "predicted_minutes")


def build_labelled_examples(flights: DataFrame) -> DataFrame:
    """Label airborne sightings with the minutes until the flight's next on-ground sighting.

    Sightings with no subsequent landing are dropped.
    """
    lookahead_window = Window.partitionBy("id").orderBy(desc("snapshot_ts"))
    landing_ts = F.min(expr("if(on_ground = 1, snapshot_ts, NULL)")).over(
        lookahead_window
    )
    return (
        active_flights(
            sightings(flights, "on_ground", *_INPUT_COLUMNS).withColumn(
                "landed", landing_ts
            )
        )
        .filter("landed IS NOT NULL")
        .withColumn("actual_minutes", minutes_between("snapshot_ts", "landed"))
    )


def fit(training: DataFrame, airports: DataFrame) -> RemainingTimeModel | None:
    """Fit the model on labelled examples, or return ``None`` if there are none.

    The features are bucketized, so one aggregation reduces any number of examples to a weighted
    histogram of bounded size. The tree's repeated training passes scan only that histogram.
    """
    features = _feature_expressions()
    label_bucket = expr("double(floor(2 * sqrt(actual_minutes))) AS label")
    histogram = materialize(
        with_airports(training, deduplicate_airports(airports))
        .groupBy(
            label_bucket, *[feature.alias(name) for name, feature in features.items()]
        )
        .agg(avg("actual_minutes").alias("minutes"), count("*").alias("weight"))
    )
    if histogram.isEmpty():
        return None
    features_df = _assemble_features(histogram, list(features))
    # With this many bins MLlib considers every bucket boundary as a split instead of sampling.
    tree = DecisionTreeRegressor(
        predictionCol="situation",
        weightCol="weight",
        maxDepth=8,
        maxBins=4096,
        minInstancesPerNode=5,
        seed=0,
    ).fit(features_df)
    median = percentile("minutes", 0.5, col("weight")).alias("predicted_minutes")
    medians = tree.transform(features_df).groupBy("situation").agg(median)
    return RemainingTimeModel(tree, materialize(medians))


def predict(
    model: RemainingTimeModel | None, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes`` to airborne records, scoring each record independently."""
    if model is None:
        return flights.withColumn("predicted_minutes", lit(None).cast("double"))
    features = _feature_expressions()
    features_df = with_airports(flights, deduplicate_airports(airports)).withColumns(
        features
    )
    return (
        model.tree.transform(_assemble_features(features_df, list(features)))
        .join(broadcast_if_small(model.medians), "situation", "left")
        .select(*flights.columns, "predicted_minutes")
    )


def _feature_expressions() -> dict[str, Column]:
    sqrt_remaining_km, sqrt_flown_km = [
        when(is_valid_coordinate(), sqrt(great_circle_km(POSITION, airport)))
        for airport in (DESTINATION_POINT, ORIGIN_POINT)
    ]
    heading_offset = radians("heading") - bearing(POSITION, DESTINATION_POINT)
    return {
        "to_go_step": _bucketize(sqrt_remaining_km, 0, 142, 71),
        "flown_step": _bucketize(sqrt_flown_km, 0, 142, 14),
        "off_course_step": _bucketize(1 - cos(heading_offset), 0, 0.1, 1),
        "altitude_step": _bucketize(col("altitude"), 0, 45_000, 9),
        "speed_step": _bucketize(col("ground_speed"), 0, 600, 24),
        "climb_step": _bucketize(col("vertical_speed"), -250, 250, 1),
    }


def _bucketize(value: Column, low: float, high: float, n_buckets: int) -> Column:
    """Return the value's equal-width bucket index over ``low`` to ``high``, or -1 if it is null."""
    return coalesce(width_bucket(value, lit(low), lit(high), n_buckets), lit(-1))


def _assemble_features(df: DataFrame, feature_columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        df
    )
