"""Exact proximity search for airborne flights at any traffic density.

Sightings at an identical *point*, such as the placeholder (0, 0), have the same neighbours. Only
the one with the smallest id, the *leader*, is queried. The others, its *followers*, reuse the result.

Most cells are *sparse*: they hold so few points that a single task compares them with every query
point in range of the cell, and emits only a count and a nearest neighbour per leader.

In *dense* cells, leaders traverse a cell tree breadth-first, with one join per level. Cells out of
range are pruned, and cells fully in range are counted without being expanded. Individual points are
therefore only compared at the range boundary and near the leader, where its nearest neighbour lies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    sqrt,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from skytally.analytics.cell_tree import AXES, TreeLevel, build_levels
from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    cartesian_km,
    great_circle_km,
    is_valid_coordinate,
)
from skytally.operators.cleaning import active_flights
from skytally.operators.sightings import sightings
from skytally.operators.spatial import CELL, Axis, in_own_cell, in_reachable_cells
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.runtime.scratch import keeps_only_result, materialize, shuffles_released

_POINT_COLUMNS = ["snapshot_ts", *POSITION, "altitude"]
_LEADER_KEY = ["leader", "snapshot_ts"]
_OTHER_POSITION = ("other_latitude", "other_longitude")

# Extreme altitudes are clamped in the tree to a value that doubles still represent exactly.
_MAX_ALTITUDE_FEET = 10**12

# Root cell side length and maximum distance rounding error, in units of the search range.
_ROOT_CELL_SIZE = 8
_EPSILON = 1e-6

# A tree materializes its points at every level, which only pays off above this many full leaves.
_MAX_SPARSE_LEAVES = 2 ** len(AXES)
_POINTS_PER_TASK = 150_000

_SQUARED_CHORD = " + ".join(f"({a} - other_{a}) * ({a} - other_{a})" for a in "xyz")


@dataclass(frozen=True)
class ProximityConfig:
    """``km`` and ``feet`` are the proximity thresholds. ``leaf_spots`` only affects performance."""

    km: float = 9.26
    feet: int = 1000
    leaf_spots: int = 48


@keeps_only_result
def close_aircraft(
    flights: DataFrame, search: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Return airborne sightings with neighbours in range, plus their count and the nearest one."""
    with shuffles_released(flights.sparkSession):
        airborne = materialize(
            active_flights(sightings(flights, "on_ground", "altitude", *POSITION))
            .filter(is_valid_coordinate() & col("altitude").isNotNull())
            .select("id", *_POINT_COLUMNS)
        )
        points = airborne.groupBy(*_POINT_COLUMNS).agg(
            F.min("id").alias("leader"), count("*").alias("n")
        )
        points = materialize(points)
    shared_points = materialize(
        points.filter("n > 1").select(*_POINT_COLUMNS, "leader")
    )
    followers = airborne.join(broadcast_if_small(shared_points), _POINT_COLUMNS).filter(
        "id != leader"
    )
    followers = materialize(followers.select("id", *_LEADER_KEY))
    colocated = followers.selectExpr(
        *_LEADER_KEY, "1 AS n", "struct(0D AS km, id) AS nearest"
    )
    neighbours = reduce(
        DataFrame.unionByName, _find_neighbours(points, search), colocated
    )
    leaders = materialize(
        neighbours.groupBy(*_LEADER_KEY).agg(
            F.sum("n").alias("n"), F.min("nearest").alias("nearest")
        )
    )

    leader_rows = leaders.select(*_LEADER_KEY, "n", "nearest.id", "nearest.km")
    follower_rows = broadcast_if_small(followers).join(leaders, _LEADER_KEY)
    return leader_rows.union(
        follower_rows.selectExpr(
            "id", "snapshot_ts", "n", "least(leader, nearest.id)", "nearest.km"
        )
    ).toDF("id", "snapshot_ts", "n_close", "nearest_id", "nearest_km")


def _with_axes(points: DataFrame, search: ProximityConfig) -> DataFrame:
    height = expr(
        f"least(greatest(altitude, -{_MAX_ALTITUDE_FEET}), {_MAX_ALTITUDE_FEET})"
    )
    axes = [
        *[value / search.km for value in cartesian_km(POSITION)],
        height / search.feet,
    ]
    return points.withColumns(
        {**dict(zip(AXES, axes)), "exact": height == col("altitude")}
    )


def _assign_root_cells(
    points: DataFrame, assign_cells: Callable = in_reachable_cells
) -> DataFrame:
    axes = [Axis(col(axis), 1 + _EPSILON, _ROOT_CELL_SIZE) for axis in AXES]
    return assign_cells(points, axes).withColumn(CELL, xxhash64(CELL, "snapshot_ts"))


def _find_neighbours(points: DataFrame, search: ProximityConfig) -> Iterator[DataFrame]:
    """Yield partial results per leader: a neighbour count ``n`` and a nullable ``nearest``."""
    n_partitions = max(
        points.count() // _POINTS_PER_TASK, get_shuffle_partitions(points.sparkSession)
    )
    points = _assign_root_cells(_with_axes(points, search), in_own_cell)
    dense_cells = (
        points.groupBy(CELL)
        .count()
        .filter(col("count") > _MAX_SPARSE_LEAVES * search.leaf_spots)
    )
    dense_cells = materialize(dense_cells.select(CELL))
    has_dense_cells = not dense_cells.isEmpty()
    dense_cells = broadcast_if_small(dense_cells)
    sparse = points.join(dense_cells, CELL, "anti")
    queries = _assign_root_cells(sparse)
    yield _find_sparse_neighbours(
        queries.join(dense_cells, CELL, "anti"), sparse, n_partitions, search
    )
    if not has_dense_cells:
        return

    levels = build_levels(
        materialize(points.join(dense_cells, CELL, "semi")), search.leaf_spots
    )
    frontier = _assign_root_cells(_build_query_points(levels, search))
    reachable_cells = broadcast_if_small(materialize(frontier.select(CELL).distinct()))
    root_points = sparse.join(reachable_cells, CELL, "semi").unionByName(
        levels[0].spots.select(*sparse.columns)
    )
    boundary_queries = queries.join(dense_cells, CELL, "semi").withColumn(
        "squared_bound", _squared_bound(lit(1))
    )
    frontier = frontier.union(materialize(boundary_queries.select(*frontier.columns)))
    yield _join_leaf_points(frontier, materialize(root_points), search)
    yield from _find_dense_neighbours(frontier, levels, search)


def _find_sparse_neighbours(
    searchers: DataFrame, points: DataFrame, n_partitions: int, search: ProximityConfig
) -> DataFrame:
    """Search sparse cells. Axes are recomputed after the shuffle, and pairs are never shuffled."""

    def partition_by_cell(df: DataFrame, extra_col: str) -> DataFrame:
        df = df.select(CELL, "leader", *POSITION, "altitude", extra_col)
        return _with_axes(df.repartition(n_partitions, CELL), search)

    km = great_circle_km(POSITION, _OTHER_POSITION)
    return (
        _level_pairs(
            partition_by_cell(searchers, "snapshot_ts"),
            _alias_as_other(partition_by_cell(points, "n")),
            search,
        )
        .filter(_is_in_range(search))
        .groupBy(CELL, *_LEADER_KEY)
        .agg(
            F.sum("n").alias("n"), F.min(struct(km.alias("km"), "id")).alias("nearest")
        )
        .drop(CELL)
    )


def _find_dense_neighbours(
    frontier: DataFrame, levels: list[TreeLevel], search: ProximityConfig
) -> Iterator[DataFrame]:
    def squared_norm(template: str) -> Column:
        return expr(
            " + ".join(
                f"{template.format(a=a)} * {template.format(a=a)}" for a in "xyz"
            )
        )

    min_dist = "greatest(min_{a} - {a}, {a} - max_{a}, 0)"
    max_dist = "greatest({a} - min_{a}, max_{a} - {a})"
    # Leave a margin because chords are slightly shorter than great-circle distances.
    inner_radius = 1 - _EPSILON - (search.km / EARTH_RADIUS_KM) ** 2
    is_reachable = (squared_norm(min_dist) <= 1 + _EPSILON) & (
        expr(min_dist.format(a="h")) <= 1 + _EPSILON
    )
    can_bulk_count = (
        (squared_norm(max_dist) < inner_radius**2)
        & (expr(max_dist.format(a="h")) < 1 - _EPSILON)
        & col("exact")
        & (squared_norm(min_dist) > col("squared_bound"))
    )
    for level in levels[1:]:
        children = broadcast_if_small(level.cells)
        candidates = (
            frontier.withColumnRenamed(CELL, "parent")
            .join(children, "parent")
            .filter(is_reachable)
        )
        counts = (
            candidates.filter(can_bulk_count)
            .groupBy(*_LEADER_KEY)
            .agg(F.sum("n").alias("n"))
        )
        yield counts.withColumn("nearest", lit(None))
        frontier = materialize(
            candidates.filter(~can_bulk_count).select(*frontier.columns)
        )
        yield _join_leaf_points(frontier, level.spots, search)


def _build_query_points(levels: list[TreeLevel], search: ProximityConfig) -> DataFrame:
    """Bound each point's nearest-neighbour distance. In dense cells, refine it using its own leaf."""
    points = reduce(DataFrame.unionByName, [level.spots for level in levels])
    if len(levels) > 1:
        dense = materialize(
            reduce(DataFrame.unionByName, [level.spots for level in levels[1:]])
        )
        others = broadcast_if_small(_alias_as_other(dense))
        closest = _level_pairs(dense.drop("n"), others, search).groupBy(*_LEADER_KEY)
        closest = closest.agg(sqrt(F.min(expr(_SQUARED_CHORD))).alias("closest"))
        points = points.join(closest, _LEADER_KEY, "left")
        points = points.withColumn("bound", least("bound", "closest"))
        # Query points are small in bytes but expensive to process, so repartition explicitly.
        points = materialize(
            points.repartition(get_shuffle_partitions(points.sparkSession))
        )
    return points.select(
        "leader",
        *_POINT_COLUMNS,
        *AXES,
        _squared_bound(col("bound")).alias("squared_bound"),
    )


def _squared_bound(bound: Column) -> Column:
    return F.pow(bound + _EPSILON, 2)


def _alias_as_other(points: DataFrame) -> DataFrame:
    aliases = [f"{name} AS other_{name}" for name in (*POSITION, "altitude", *"xyz")]
    return points.selectExpr(CELL, "leader AS id", "n", *aliases)


def _level_pairs(
    searchers: DataFrame, others: DataFrame, search: ProximityConfig
) -> DataFrame:
    """Join query points to other points by leaf cell, keeping pairs within the altitude range."""
    altitude_diff = try_subtract("altitude", "other_altitude")
    in_altitude_range = (altitude_diff > -search.feet) & (altitude_diff < search.feet)
    return searchers.join(others, CELL).filter(in_altitude_range & expr("leader != id"))


def _is_in_range(search: ProximityConfig) -> Column:
    km = great_circle_km(POSITION, _OTHER_POSITION)
    return (expr(_SQUARED_CHORD) <= 1 + _EPSILON) & (km < search.km)


def _join_leaf_points(
    searchers: DataFrame, points: DataFrame, search: ProximityConfig
) -> DataFrame:
    """Search leaf cells. Points beyond the bound cannot be the nearest, so they are only counted."""
    km = great_circle_km(POSITION, _OTHER_POSITION)
    may_be_nearest = expr(f"{_SQUARED_CHORD} <= squared_bound")
    candidate = [when(may_be_nearest, value) for value in (km, col("id"))]
    return (
        _level_pairs(searchers, broadcast_if_small(_alias_as_other(points)), search)
        .filter(_is_in_range(search))
        .groupBy(*_LEADER_KEY, *candidate)
        .agg(F.sum("n"))
        .toDF(*_LEADER_KEY, "km", "id", "n")
        .selectExpr(
            *_LEADER_KEY, "n", "if(id IS NULL, NULL, struct(km, id)) AS nearest"
        )
    )
