"""Release validation rules and the report of failure counts per run and rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from skytally.operators.indicators import CONTINENT_NAMES
from skytally.plans.catalog import METRIC_SPECS
from skytally.plans.history import RUN
from skytally.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema

VALIDATION_REPORT_SCHEMA = build_schema(
    **{RUN: TIMESTAMP}, rule_name=STRING, n_failures=LONG, run_passes=BOOLEAN
)


@dataclass(frozen=True)
class ValidationRule:
    """A data quality rule evaluated for each run.

    ``failures`` is a SQL aggregate that counts violations over the run's indicator, scope, subject
    and metric columns. A run with no metrics appears as a single row of nulls.
    """

    name: str
    failures: str
    blocks_release: bool


# A low-traffic snapshot may have no airport with both inbound and outbound flights.
_REQUIRED_INDICATORS = [
    name for name in METRIC_SPECS if name != "most_imbalanced_airport"
]

RELEASE_RULES = (
    ValidationRule(
        "indicator_missing",
        " + ".join(
            f"int(count_if(indicator = '{name}') = 0)" for name in _REQUIRED_INDICATORS
        ),
        blocks_release=True,
    ),
    ValidationRule(
        "leader_unnamed",
        "count_if(indicator IN ('top_airline', 'top_aircraft_model') AND subject IS NULL)",
        blocks_release=True,
    ),
    ValidationRule(
        "regional_leader_unnamed",
        "count_if(indicator = 'top_regional_airline' AND subject IS NULL)",
        blocks_release=False,
    ),
    ValidationRule(
        "continent_unlabelled",
        "count_if(indicator IN ('top_regional_airline', 'mean_distance_per_continent')"
        f" AND scope NOT IN {tuple(CONTINENT_NAMES)})",
        blocks_release=False,
    ),
)


def validate(
    runs_df: DataFrame,
    metrics_df: DataFrame,
    rules: Sequence[ValidationRule] = RELEASE_RULES,
) -> DataFrame:
    """Return one row per run and rule, evaluating all rules in one aggregation even if some fail."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            expr(rule.failures).cast("long").alias("n_failures"),
        )
        for rule in rules
    ]
    pass_conditions = [
        f"({rule.failures}) = 0" for rule in rules if rule.blocks_release
    ]
    run_passes = expr(" AND ".join(pass_conditions) or "true")
    return (
        runs_df.join(metrics_df, RUN, "left")
        .groupBy(RUN)
        .agg(array(*rule_results).alias("outcomes"), run_passes.alias("run_passes"))
        .select(RUN, inline("outcomes"), "run_passes")
    )
