"""Data quality reports for the feed and lookup tables, including how much traffic is affected."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    max_by,
    sort_array,
)

from skytally.functions.geo import is_valid_coordinate
from skytally.functions.time import minutes_between, utc_day
from skytally.operators.cleaning import has_route, is_active, routed_flights
from skytally.operators.enrich import enrich, has_route_distance, is_regional
from skytally.operators.sequence import with_timeline_columns
from skytally.operators.sightings import flight_window
from skytally.runtime.broadcast import broadcast_if_small
from skytally.schemas import DESTINATION, ORIGIN
from skytally.sources.lookups import Lookups


def feed_quality_report(
    flights: DataFrame, late_after_minutes: float = 30
) -> DataFrame:
    """Count duplicate, incomplete, invalid and late records per snapshot."""
    n_rows = count("*")
    is_late = minutes_between("snapshot_ts", "received_ts") > late_after_minutes
    return flights.groupBy("snapshot_ts").agg(
        n_rows.alias("n_rows"),
        (n_rows - count_distinct("record_id")).alias("n_repeated"),
        (n_rows - count("id")).alias("n_no_id"),
        (n_rows - count_if(has_route())).alias("n_no_route"),
        (n_rows - count_if(col("on_ground").isin(0, 1))).alias("n_bad_flag"),
        (n_rows - count_if(is_valid_coordinate())).alias("n_bad_position"),
        count_if(is_late).alias("n_late"),
    )


def feed_lateness(
    flights: DataFrame, percentiles: Sequence[int] = (50, 95, 99, 100)
) -> DataFrame:
    """Compute daily percentiles of the delay from capture to arrival, rounded up to whole minutes.

    These show how long to wait before computing a run, and how long late data keeps changing it.
    """
    delay = ceil(minutes_between("snapshot_ts", "received_ts")).alias("minutes")
    histogram = flights.groupBy(
        utc_day("snapshot_ts").alias("flight_day"), delay
    ).count()
    window = Window.partitionBy("flight_day")
    cumulative = histogram.withColumns(
        {
            "arrived": F.sum("count").over(window.orderBy("minutes")),
            "total": F.sum("count").over(window),
        }
    )
    percentile_cols = [
        expr(
            f"min(if(100 * arrived >= {percent} * total, minutes, NULL)) AS minutes_p{percent}"
        )
        for percent in percentiles
    ]
    return cumulative.groupBy("flight_day").agg(
        F.sum("count").alias("n_rows"), *percentile_cols
    )


def cleaning_funnel(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Count rows per snapshot: raw, cleaned, enriched, and passing each indicator filter."""
    raw_counts = flights.groupBy("snapshot_ts").agg(
        count("*").alias("n_raw"), count_if(has_route()).alias("n_routed")
    )
    enriched_counts = (
        enrich(flights, lookups)
        .groupBy("snapshot_ts")
        .agg(
            count("*").alias("n_enriched"),
            count_if(is_active()).alias("n_active"),
            count_if(is_regional()).alias("n_regional"),
            count_if(has_route_distance()).alias("n_measured"),
        )
    )
    return raw_counts.join(enriched_counts, "snapshot_ts", "left").fillna(0)


def snapshot_gaps(
    flights: DataFrame, gap_minutes: float = 45, lookback: int = 6
) -> DataFrame:
    """Flag snapshots that follow a missed capture or have less than half the baseline record count.

    The baseline is the median of the previous ``lookback`` snapshots.
    """

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        sizes = collect_list("n_records").over(window.rowsBetween(-lookback, -1))
        return {
            "previous_ts": lag("snapshot_ts").over(window),
            "sizes": sort_array(sizes),
        }

    snapshots = flights.groupBy("snapshot_ts").agg(
        count_distinct("record_id").alias("n_records")
    )
    baseline = expr(
        "(get(sizes, int((size(sizes) - 1) / 2)) + get(sizes, int(size(sizes) / 2))) / 2"
    )
    after_gap = minutes_between("previous_ts", "snapshot_ts") > gap_minutes
    return with_timeline_columns(snapshots, lookback, build_lookback_columns).select(
        "snapshot_ts",
        "n_records",
        "previous_ts",
        after_gap.eqNullSafe(True).alias("after_gap"),
        baseline.alias("usual_records"),
        (col("n_records") < baseline / 2).eqNullSafe(True).alias("cut_short"),
    )


def snapshot_turnover(flights: DataFrame) -> DataFrame:
    """Count new, retained and dropped flights between consecutive snapshots.

    Flights are grouped by their previous sighting time to avoid a self-join. Rows with a null id
    are not counted, but their snapshot still appears in the timeline.
    """
    snapshot_counts = (
        flights.select("id", "snapshot_ts")
        .distinct()
        .withColumn("seen_before", lag("snapshot_ts").over(flight_window()))
        .groupBy("snapshot_ts", "seen_before")
        .agg(count("id").alias("n"))
        .groupBy("snapshot_ts")
        .agg(
            F.sum("n").alias("n_flights"),
            F.max("seen_before").alias("seen_last"),
            max_by("n", "seen_before").alias("n_seen_last"),
        )
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_ts": lag("snapshot_ts").over(window),
            "n_previous": lag("n_flights", 1, 0).over(window),
        }

    n_retained = "if(seen_last = previous_ts, n_seen_last, 0)"
    return with_timeline_columns(snapshot_counts, 1, build_lag_columns).selectExpr(
        "snapshot_ts",
        "previous_ts",
        f"n_flights - {n_retained} AS n_new",
        f"{n_retained} AS n_staying",
        f"n_previous - {n_retained} AS n_gone",
    )


def unmatched_codes(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Report routed flights' codes with no lookup match, with counts and first and last seen times.

    An airline is unmatched only if neither of its codes matches. It is reported by ICAO code.
    """
    lookup_codes = {
        ORIGIN: lookups.airports.select("iata_code"),
        DESTINATION: lookups.airports.select("iata_code"),
        "aircraft_code": lookups.planes.select("aircraft_code"),
        "airline_icao": lookups.airlines.select("airline_icao"),
        "airline_iata": lookups.airlines.select("airline_iata"),
    }
    joined = routed_flights(flights)
    for column, codes in lookup_codes.items():
        known_codes = broadcast_if_small(codes.distinct().toDF(f"found_{column}"))
        joined = joined.join(known_codes, expr(f"{column} = found_{column}"), "left")
    lookup_results = joined.selectExpr(
        "snapshot_ts",
        f"""stack(4,
            'airports', {ORIGIN}, found_{ORIGIN},
            'airports', {DESTINATION}, found_{DESTINATION},
            'planes', aircraft_code, found_aircraft_code,
            'airlines', airline_icao, coalesce(found_airline_icao, found_airline_iata)
        ) AS (lookup_name, code, found)""",
    )
    return (
        lookup_results.filter("code IS NOT NULL AND found IS NULL")
        .groupBy("lookup_name", "code")
        .agg(
            count("*").alias("n_misses"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )


def ambiguous_lookup_codes(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Report duplicate lookup codes and the number of flight records that reference each."""
    key = ["code_kind", "code"]
    lookup_codes = [
        lookups.airports.selectExpr("'airport'", "iata_code"),
        lookups.planes.selectExpr("'aircraft'", "aircraft_code"),
        lookups.airlines.selectExpr("'airline_icao'", "airline_icao"),
        lookups.airlines.selectExpr("'airline_iata'", "airline_iata"),
    ]
    duplicate_codes = (
        reduce(DataFrame.union, lookup_codes)
        .toDF(*key)
        .dropna()
        .groupBy(*key)
        .agg(count("*").alias("n_lookup_rows"))
        .filter("n_lookup_rows > 1")
    )
    flight_codes = flights.selectExpr(f"""stack(5,
            'airport', {ORIGIN},
            'airport', nullif({DESTINATION}, {ORIGIN}),
            'aircraft', aircraft_code,
            'airline_icao', airline_icao,
            'airline_iata', airline_iata
        ) AS (code_kind, code)""")
    usage = flight_codes.groupBy(*key).agg(count("*").alias("n_flight_rows"))
    return duplicate_codes.join(usage, key, "left").fillna(0)
