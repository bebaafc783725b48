"""Traffic indicators.

Each takes enriched flights and optional grouping columns ``by``. Without them the input is treated
as one snapshot; with ``by=["snapshot_ts"]`` one job covers the full history. Rows are always
aggregated before ranking, so skew by airline, airport or snapshot does not increase shuffle size.

Parameters named ``traffic`` also accept the output of ``aggregate_traffic``. This lets several
indicators share one scan of the flights, or be computed from a stored mart.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    isnotnull,
    lit,
    substring_index,
    try_element_at,
)

from skytally.operators.cleaning import active_flights
from skytally.operators.enrich import (
    DESTINATION_CONTINENT,
    ORIGIN_CONTINENT,
    MatchMode,
    enrich,
    is_regional,
)
from skytally.operators.ranking import rows_at_max, top_n
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize
from skytally.schemas import DESTINATION, ORIGIN, ROUTE
from skytally.sources.lookups import Lookups

# Published label for each continent code. Other codes, such as AN, have no label.
CONTINENT_NAMES = {
    "NA": "North America",
    "SA": "South America",
    "EU": "Europe",
    "AS": "Asia",
    "AF": "Africa",
    "OC": "Australia",
}

# Additive measures and the SQL expressions that compute them from enriched rows.
MEASURES = {
    "n_rows": "count(*)",
    "n_active": "count_if(on_ground = 0)",
    "n_measured": "count_if(distance > 0)",
    "distance_sum": "nvl(sum(distance), 0)",
}


def aggregate_traffic(
    traffic: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``MEASURES`` plus any additional aggregates."""
    measure_sql = (
        {name: f"sum({name})" for name in MEASURES}
        if _is_aggregated(traffic)
        else MEASURES
    )
    measures = [expr(f"{sql} AS {name}") for name, sql in measure_sql.items()]
    return traffic.groupBy(*keys).agg(*measures, *aggregates)


def top_airline(traffic: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the airline with the most airborne flights."""
    return _find_most_active(traffic, by, "airline_name").toDF(
        *by, "airline_name", "nb_flights"
    )


def top_regional_airline(
    traffic: DataFrame, by: Sequence[str] = (), names: dict[str, str] = CONTINENT_NAMES
) -> DataFrame:
    """Return the airline with the most airborne intracontinental flights per continent."""
    regional = traffic.filter(is_regional()).withColumn(
        "continent", col(ORIGIN_CONTINENT)
    )
    return _with_continent_name(
        _find_most_active(regional, [*by, "continent"], "airline_name"), names
    )


def longest_active_flight(
    routes: DataFrame, by: Sequence[str] = (), distances: DataFrame | None = None
) -> DataFrame:
    """Return the airborne flights with the longest route, keeping all ties and all columns.

    Accepts enriched flights, but is cheaper as the ``choose`` step of ``enrich``. ``distances``
    is an optional smaller table from which to compute the maximum distance of airborne flights.
    """
    return rows_at_max(active_flights(routes), "distance", by, among=distances)


def mean_distance_per_continent(
    traffic: DataFrame, by: Sequence[str] = (), names: dict[str, str] = CONTINENT_NAMES
) -> DataFrame:
    """Return the mean distance of measured routes per origin continent, airborne or not."""
    totals = aggregate_traffic(traffic, [*by, ORIGIN_CONTINENT]).filter(
        "n_measured > 0"
    )
    means = totals.selectExpr(
        *by,
        f"{ORIGIN_CONTINENT} AS continent",
        "distance_sum / n_measured AS distance_mean",
    )
    return _with_continent_name(means, names)


def top_aircraft_model(traffic: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the aircraft model with the most airborne flights."""
    return _find_most_active(traffic, by, "aircraft_name").withColumnRenamed(
        "aircraft_name", "aircraft"
    )


def top_manufacturer(
    traffic: DataFrame, manufacturers: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the manufacturer with the most airborne flights.

    ``manufacturers`` maps each aircraft code to one manufacturer. Unmatched models fall back to
    the first word of the model name.
    """
    models = aggregate_traffic(
        _filter_airborne(traffic), [*by, "aircraft_code", "aircraft_name"]
    )
    manufacturer = substring_index("aircraft_name", " ", 1)
    if manufacturers is not None:
        models = models.join(broadcast_if_small(manufacturers), "aircraft_code", "left")
        manufacturer = coalesce("manufacturer", manufacturer)
    resolved = models.withColumn("manufacturer", manufacturer).filter(
        "manufacturer != ''"
    )
    return _find_most_active(resolved, by, "manufacturer")


def top_models_per_airline(
    traffic: DataFrame, by: Sequence[str] = (), k: int = 3
) -> DataFrame:
    """Return the ``k`` most used aircraft models per airline, airborne or not."""
    return _find_top_models(traffic, by, "airline_name", k)


def top_models_per_country(
    traffic: DataFrame, by: Sequence[str] = (), k: int = 3
) -> DataFrame:
    """Return the ``k`` most used aircraft models per airline home country, airborne or not."""
    return _find_top_models(traffic, by, "airline_country", k)


def airport_traffic(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count departures and arrivals per airport code in a single scan of the flights.

    Rows with a null id are excluded from the counts, but still considered for ``one_sided``.
    """
    endpoints = enriched.selectExpr(
        *by,
        "bigint(id IS NOT NULL) AS n_identified",
        f"stack(2, {ORIGIN}, true, {DESTINATION}, false) AS (airport_iata, outbound)",
    )
    return _aggregate_by_airport(endpoints, by)


def most_imbalanced_airport(
    enriched: DataFrame, by: Sequence[str] = (), include_one_sided: bool = False
) -> DataFrame:
    """Return the airports whose departure and arrival counts differ most, including ties."""
    return _find_most_imbalanced_airports(
        airport_traffic(enriched, by), by, include_one_sided
    )


def compute_all_indicators(
    flights: DataFrame,
    lookups: Lookups,
    by: Sequence[str] = (),
    match: MatchMode = "all",
) -> dict[str, DataFrame]:
    """Compute the seven published indicators from raw flights, keyed by indicator name.

    The wide table is too large to cache, so one pass aggregates it with grouping sets: by airline,
    model and continents, by origin, and by destination. This shared summary provides six indicators
    and the maximum distance. Only the details of the longest flights require a second scan.
    """
    keys = ["airline_name", "aircraft_name", ORIGIN_CONTINENT, DESTINATION_CONTINENT]
    grouping_sets = [[*by, *keys], [*by, ORIGIN], [*by, DESTINATION]]
    measures = MEASURES | {
        "distance": "max(if(on_ground = 0, distance, NULL))",
        "n_identified": "count(id)",
    }
    grouped = enrich(flights, lookups, match).groupingSets(
        grouping_sets, *by, *keys, *ROUTE
    )
    totals = materialize(
        grouped.agg(*[expr(f"{sql} AS {name}") for name, sql in measures.items()])
    )
    # Enriched flights always have both airport codes, so null codes identify the grouping set.
    totals = totals.withColumns(
        {"airport_iata": coalesce(*ROUTE), "outbound": isnotnull(ORIGIN)}
    )
    summary = totals.filter("airport_iata IS NULL")
    endpoints = totals.filter("airport_iata IS NOT NULL")
    select_longest = partial(longest_active_flight, by=by, distances=summary)
    return {
        "top_airline": top_airline(summary, by),
        "top_regional_airline": top_regional_airline(summary, by),
        "longest_active_flight": enrich(flights, lookups, match, choose=select_longest),
        "mean_distance_per_continent": mean_distance_per_continent(summary, by),
        "top_aircraft_model": top_aircraft_model(summary, by),
        "top_models_per_airline": top_models_per_airline(summary, by),
        "most_imbalanced_airport": _find_most_imbalanced_airports(
            _aggregate_by_airport(endpoints, by), by, False
        ),
    }


def _aggregate_by_airport(endpoints: DataFrame, by: Sequence[str]) -> DataFrame:
    departures = "sum(if(outbound, n_identified, 0))"
    arrivals = "sum(if(outbound, 0, n_identified))"
    return endpoints.groupBy(*by, "airport_iata").agg(
        expr(f"{departures} AS nb_departures"),
        expr(f"{arrivals} AS nb_arrivals"),
        expr(f"abs({departures} - {arrivals}) AS difference"),
        expr("min(outbound) = max(outbound) AS one_sided"),
    )


def _find_most_imbalanced_airports(
    airports: DataFrame, by: Sequence[str], include_one_sided: bool
) -> DataFrame:
    if not include_one_sided:
        airports = airports.filter("NOT one_sided")
    imbalances = airports.select(*by, "airport_iata", "difference")
    if not by:
        return rows_at_max(materialize(imbalances), "difference")
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc("difference")))
    return imbalances.withColumn("place", rank).filter("place = 1").drop("place")


def _is_aggregated(traffic: DataFrame) -> bool:
    return MEASURES.keys() <= set(traffic.columns)


def _filter_airborne(traffic: DataFrame) -> DataFrame:
    return (
        traffic.filter("n_active > 0")
        if _is_aggregated(traffic)
        else active_flights(traffic)
    )


def _find_most_active(traffic: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Return the ``name`` value with the most airborne rows. Null counts as 0, so it ranks last."""
    totals = aggregate_traffic(_filter_airborne(traffic), [*by, name])
    counts = totals.selectExpr(
        *by, name, f"if({name} IS NULL, 0, n_active) AS number_of_flights"
    )
    return top_n(counts, 1, [desc("number_of_flights"), name], by)


def _find_top_models(
    traffic: DataFrame, by: Sequence[str], group_col: str, k: int
) -> DataFrame:
    keys = [*by, group_col, "aircraft_name"]
    totals = aggregate_traffic(
        traffic.dropna(subset=[group_col, "aircraft_name"]), keys
    )
    counts = totals.selectExpr(*keys, "n_rows AS number_of_flights")
    return top_n(
        counts, k, [desc("number_of_flights"), "aircraft_name"], [*by, group_col]
    )


def _with_continent_name(df: DataFrame, names: dict[str, str]) -> DataFrame:
    labels = create_map(*[lit(text) for entry in names.items() for text in entry])
    return df.withColumn("continent_name", try_element_at(labels, "continent"))
