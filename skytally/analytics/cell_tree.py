"""Hierarchical spatial index of the airspace that recursively subdivides dense grid cells."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit, xxhash64

from skytally.operators.spatial import CELL
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize

# Point coordinates, normalized so that the search range is 1 on every axis.
AXES = ("x", "y", "z", "h")


@dataclass(frozen=True)
class TreeLevel:
    """One level of the tree: its ``cells``, and the points (``spots``) in its leaf cells.

    Each cell has a ``parent``, a sighting count ``n``, and the bounding box of its points.
    """

    cells: DataFrame
    spots: DataFrame


def build_levels(points: DataFrame, leaf_size: int) -> list[TreeLevel]:
    """Starting from each point's ``cell``, split cells larger than ``leaf_size`` at their midpoint.

    Each point also gets a ``bound``: an upper bound on the distance to a neighbour within the
    altitude range. It is derived from the point's enclosing cells where possible, and defaults to 1.
    """
    bbox = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    counts = count("*").alias("n_spots"), F.sum("n").alias("n")
    max_extent = f"greatest({', '.join(f'max_{axis} - min_{axis}' for axis in AXES)})"
    diagonal = (
        f"sqrt({' + '.join(f'pow(max_{axis} - min_{axis}, 2)' for axis in 'xyz')})"
    )
    child_cols = {
        "parent": col(CELL),
        CELL: xxhash64(CELL, *[_is_in_upper_half(axis, max_extent) for axis in AXES]),
        "bound": expr(
            f"least(bound, if(max_h - min_h < 0.999 AND exact, {diagonal}, 1))"
        ),
    }

    levels = []
    points = points.withColumns({"parent": col(CELL), "bound": lit(1.0)})
    while True:
        cells = points.groupBy("parent", CELL).agg(
            *counts, *bbox, every("exact").alias("exact")
        )
        cells = materialize(cells)
        dense_cells = cells.filter(f"n_spots > {leaf_size} AND {max_extent} > 0").drop(
            "parent", "n"
        )
        if dense_cells.isEmpty():
            return [*levels, TreeLevel(cells, points)]
        dense_cells = broadcast_if_small(dense_cells)
        levels.append(TreeLevel(cells, points.join(dense_cells, CELL, "anti")))
        dense_points = points.withColumnRenamed("exact", "own_exact").join(
            dense_cells, CELL
        )
        dense_points = dense_points.withColumns(
            {**child_cols, "exact": col("own_exact")}
        )
        points = materialize(dense_points.select(*points.columns))


def _is_in_upper_half(axis: str, max_extent: str) -> Column:
    """Split only a bounding box's longer axes. The max check ensures progress despite rounding."""
    is_long = f"2 * (max_{axis} - min_{axis}) >= {max_extent}"
    return expr(
        f"{is_long} AND (2 * {axis} > min_{axis} + max_{axis} OR {axis} = max_{axis})"
    )
