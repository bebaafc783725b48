"""A spatial grid index that turns a distance join into an equi-join.

Rows on one side are assigned to their own cell, and rows on the other are replicated to every cell
in range. A pair in range then matches in exactly one cell. The caller applies the exact predicate
to the candidate pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from skytally.functions.geo import Point, cartesian_km

CELL = "cell"

_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class Axis:
    """A grid dimension along which matching rows differ in ``value`` by at most ``reach``."""

    value: Column
    reach: float
    cell_width: float


def build_earth_axes(point: Point, radius_km: float, cell_km: float) -> list[Axis]:
    """Build Cartesian axes for a radius search on the Earth's surface.

    No coordinate difference can exceed the surface distance, so no match is missed.
    """
    return [
        Axis(value, radius_km + _TOLERANCE_KM, cell_km) for value in cartesian_km(point)
    ]


def grid_cell_id(axes: Sequence[Axis]) -> Column:
    """Return a hash identifying the grid cell that contains the row."""
    return xxhash64(*[floor(axis.value / axis.cell_width) for axis in axes])


def in_own_cell(rows: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Add a ``cell`` column with each row's grid cell id."""
    return rows.withColumn(CELL, grid_cell_id(axes))


def in_reachable_cells(rows: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Replicate each row to every ``cell`` that could contain a match."""
    index_cols = [f"_index_{n}" for n in range(len(axes))]
    for index_col, axis in zip(index_cols, axes):
        position = col(index_col)
        radius = axis.reach / axis.cell_width
        cell_range = sequence(floor(position - radius), floor(position + radius))
        rows = rows.withColumn(index_col, axis.value / axis.cell_width)
        rows = rows.withColumn(index_col, explode(cell_range))
    return rows.withColumn(CELL, xxhash64(*index_cols)).drop(*index_cols)
