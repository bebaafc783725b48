"""Fixed schemas and a common metric format for the seven published indicators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from skytally.operators.enrich import enriched_schema
from skytally.schemas import DOUBLE, FLIGHTS_SCHEMA, LONG, STRING, build_schema

# Result DataFrames keyed by indicator name.
Results = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MetricSpec:
    """An indicator's grouping (``scope``), entity (``subject``) and value (``metric``) columns."""

    scope: str | None
    subject: str | None
    metric: str

    def report_order(self) -> list[Column | str]:
        """Return the sort order for reports: metric descending, then scope and subject."""
        return [desc(self.metric), *filter(None, [self.scope, self.subject])]


METRIC_SPECS = {
    "top_airline": MetricSpec(None, "airline_name", "nb_flights"),
    "top_regional_airline": MetricSpec(
        "continent", "airline_name", "number_of_flights"
    ),
    "longest_active_flight": MetricSpec(None, "id", "distance"),
    "mean_distance_per_continent": MetricSpec("continent", None, "distance_mean"),
    "top_aircraft_model": MetricSpec(None, "aircraft", "number_of_flights"),
    "top_models_per_airline": MetricSpec(
        "airline_name", "aircraft_name", "number_of_flights"
    ),
    "most_imbalanced_airport": MetricSpec(None, "airport_iata", "difference"),
}


def indicator_schemas(
    flight_schema: StructType = FLIGHTS_SCHEMA,
) -> dict[str, StructType]:
    """Return each indicator's schema. ``longest_active_flight`` derives from the feed schema."""
    return {
        "top_airline": build_schema(airline_name=STRING, nb_flights=LONG),
        "top_regional_airline": build_schema(
            continent=STRING,
            airline_name=STRING,
            number_of_flights=LONG,
            continent_name=STRING,
        ),
        "longest_active_flight": enriched_schema(flight_schema),
        "mean_distance_per_continent": build_schema(
            continent=STRING, distance_mean=DOUBLE, continent_name=STRING
        ),
        "top_aircraft_model": build_schema(aircraft=STRING, number_of_flights=LONG),
        "top_models_per_airline": build_schema(
            airline_name=STRING, aircraft_name=STRING, number_of_flights=LONG
        ),
        "most_imbalanced_airport": build_schema(airport_iata=STRING, difference=LONG),
    }


def to_metric_rows(
    results: Results,
    leading_cols: Sequence[str] = (),
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Union all results as (indicator, scope, subject, metric), between the given shared columns."""
    metric_dfs = [
        df.selectExpr(
            *leading_cols,
            f"'{name}' AS indicator",
            f"string({METRIC_SPECS[name].scope or 'NULL'}) AS scope",
            f"string({METRIC_SPECS[name].subject or 'NULL'}) AS subject",
            f"double({METRIC_SPECS[name].metric}) AS metric",
            *trailing_cols,
        )
        for name, df in results.items()
    ]
    return reduce(DataFrame.union, metric_dfs)
