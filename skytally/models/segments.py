"""Segment airlines with k-means on traffic volume, route length and regional traffic share."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, lit, when

from skytally.operators.enrich import (
    DESTINATION_CONTINENT,
    ORIGIN_CONTINENT,
    is_regional,
)
from skytally.operators.indicators import aggregate_traffic
from skytally.runtime.scratch import keeps_only_result, materialize

_FEATURE_EXPRESSIONS = ("ln(n_rows)", "ln(distance_mean)", "regional_share")

_MOST_STARTS = 10
_MAX_ITERATIONS = 2**31 - 1


def airline_profiles(traffic: DataFrame) -> DataFrame:
    """Compute each airline's row count, mean route length and regional share over measured rows."""
    counts = aggregate_traffic(
        traffic, ["airline_name", ORIGIN_CONTINENT, DESTINATION_CONTINENT]
    )
    n_rows = F.sum("n_measured")
    n_regional = F.sum(when(is_regional(), col("n_measured")).otherwise(0))
    return (
        counts.filter("airline_name IS NOT NULL AND n_measured > 0")
        .groupBy("airline_name")
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("distance_sum") / n_rows).alias("distance_mean"),
            (n_regional / n_rows).alias("regional_share"),
        )
    )


@keeps_only_result
def airline_segments(traffic: DataFrame, k: int = 5) -> DataFrame:
    """Return each airline's profile and ``segment``. Segment 0 has the smallest carriers."""
    profiles = materialize(
        airline_profiles(traffic).sortWithinPartitions("airline_name")
    )
    stats_exprs = [
        f"array(avg({e}), if(min({e}) < max({e}), stddev_pop({e}), 0))"
        for e in _FEATURE_EXPRESSIONS
    ]
    distinct_count_expr = f"count(DISTINCT {', '.join(_FEATURE_EXPRESSIONS)})"
    n_distinct, *feature_stats = profiles.selectExpr(
        distinct_count_expr, *stats_exprs
    ).first()
    if min(k, n_distinct) < 2:
        return profiles.withColumn("segment", lit(0))

    standardised = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_kmeans(
        features_df, min(k, n_distinct), sum(stddev > 0 for _, stddev in feature_stats)
    )
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, k: int, total_variance: float) -> KMeansModel:
    """Start afresh while a segment stays empty or less than half of the variance is explained.

    Each start runs until its centres rest. If none is good enough, the best comes with a warning.
    """
    candidates = []
    for seed in range(_MOST_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit(features_df)
        sizes = model.summary.clusterSizes
        cost = model.summary.trainingCost
        unexplained_ratio = cost / (sum(sizes) * total_variance)
        if all(sizes) and unexplained_ratio <= 1 / 2:
            return model
        candidates.append((sizes.count(0), unexplained_ratio, seed, model))
    n_empty, unexplained_ratio, _, model = min(candidates)
    warnings.warn(
        f"the best of {_MOST_STARTS} starts leaves {unexplained_ratio:.0%} of the variance"
        f" and {n_empty} of {k} segments empty"
    )
    return model
