"""Hierarchical spatiotemporal grid index for proximity searches without a cross join.

A *site* is a distinct time ``t`` (seconds) and position ``x, y, z`` (kilometres from the Earth's
centre). Chord length increases with great-circle distance, so distances can be compared without
trigonometry. Level-0 cells are small enough that all sites in a cell are within range of each
other, and each further level halves the side length. A *box* is a struct that summarizes one
cell: its number of ``sites``, their bounds ``lo`` and ``hi``, and one sample site.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
)

from eventlake.functions.geo import chord_km, to_cartesian
from eventlake.operators.lookup import lookup, semi_join
from eventlake.storage.scratch import checkpoint

SPATIAL_COLUMNS = ("x", "y", "z")
SITE_COLUMNS = ("t", *SPATIAL_COLUMNS)

# Cells at this level are under a millimetre wide; their sites are compared directly regardless of count.
MAX_LEVEL = 24

# Tolerance so that rounding never puts out-of-range sites in one cell or misses an in-range pair.
_MARGIN_KM = 1e-6

# Boxes are joined on blocks of this many level-0 cells per side, which bounds the boxes per join key.
_CELLS_PER_BLOCK = 8


@dataclass(frozen=True)
class Grid:
    """Grid index for a search radius of ``km`` in great-circle distance and ``seconds`` in time."""

    km: float
    seconds: int

    def reaches(self, squared_chord: Column) -> Column:
        return squared_chord <= chord_km(self.km) ** 2

    def cell(self, level: int) -> Column:
        return struct(
            *(
                floor(col(axis) / self._side(axis) * 2**level).alias(axis)
                for axis in SITE_COLUMNS
            )
        )

    def boxes(self, sites: DataFrame, level: int, *aggregates: Column) -> DataFrame:
        """Return one ``box`` per non-empty cell, including the given aggregates."""
        cell_indices = [
            self.cell(level)[axis].alias(f"cell_{axis}") for axis in SITE_COLUMNS
        ]
        cells = sites.groupBy(*cell_indices).agg(
            count("*").alias("sites"),
            struct(*(F.min(axis).alias(axis) for axis in SITE_COLUMNS)).alias("lo"),
            struct(*(F.max(axis).alias(axis) for axis in SITE_COLUMNS)).alias("hi"),
            *(first(axis).alias(axis) for axis in SITE_COLUMNS),
            *aggregates,
        )
        cell = struct(
            *(col(f"cell_{axis}").alias(axis) for axis in SITE_COLUMNS)
        ).alias("cell")
        return cells.select(
            struct(cell, *cells.columns[len(SITE_COLUMNS) :]).alias("box")
        )

    def pair_up(
        self, df: DataFrame, lo: Column, hi: Column, boxes: DataFrame
    ) -> DataFrame:
        """Join rows with the given bounds to nearby level-0 boxes ``b`` in the same or earlier time blocks."""
        for axis in SITE_COLUMNS:
            lookback, lookahead = (
                (self.seconds, 0)
                if axis == "t"
                else (chord_km(self.km) + _MARGIN_KM,) * 2
            )
            first_block, last_block = (
                floor(floor(bound / self._side(axis)) / _CELLS_PER_BLOCK)
                for bound in (lo[axis] - lookback, hi[axis] + lookahead)
            )
            df = df.withColumn(axis, explode(sequence(first_block, last_block)))
        block_keys = (
            floor(col("box.cell")[axis] / _CELLS_PER_BLOCK).alias(axis)
            for axis in SITE_COLUMNS
        )
        return lookup(
            df, boxes.select(*block_keys, col("box").alias("b")), SITE_COLUMNS, "inner"
        ).drop(*SITE_COLUMNS)

    def with_sites(
        self, pairs: DataFrame, side: str, sites: DataFrame, level: int
    ) -> DataFrame:
        """Expand the box in column ``side`` into one row per site."""
        return _expand(pairs, side, sites.select(self.cell(level), struct("*")))

    def with_children(self, pairs: DataFrame, side: str, boxes: DataFrame) -> DataFrame:
        """Expand the box in column ``side`` into one row per child box at the next level."""
        parent_cell = struct(
            *(shiftright(col("box.cell")[axis], 1).alias(axis) for axis in SITE_COLUMNS)
        )
        return _expand(pairs, side, boxes.select(parent_cell, "box"))

    def sites_in(self, sites: DataFrame, level: int, cells: DataFrame) -> DataFrame:
        """Filter sites to the given cells and checkpoint them, so deeper levels do not scan the rest."""
        indexed_sites = sites.withColumn("cell", self.cell(level))
        return checkpoint(
            semi_join(indexed_sites, cells.distinct(), ["cell"]).drop("cell")
        )

    def _side(self, axis: str) -> float:
        return (
            self.seconds
            if axis == "t"
            else (chord_km(self.km) - _MARGIN_KM) / math.sqrt(3)
        )


def add_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add ``x, y, z`` columns derived from ``lat`` and ``lon``."""
    return points.withColumns(to_cartesian(col("lat"), col("lon")))


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two sites, or between the sample sites of two boxes."""
    return _squared_length(a[axis] - b[axis] for axis in SPATIAL_COLUMNS)


def min_squared_chord(a_lo: Column, a_hi: Column, b: Column) -> Column:
    """Return a lower bound on the squared distance from any site within the bounds to any site in box ``b``."""
    return _squared_length(
        greatest(a_lo[axis] - b["hi"][axis], b["lo"][axis] - a_hi[axis], lit(0))
        for axis in SPATIAL_COLUMNS
    )


def max_squared_chord(site: Column, b: Column) -> Column:
    """Return an upper bound on the squared distance from ``site`` to any site in box ``b``."""
    return _squared_length(
        greatest(site[axis] - b["lo"][axis], b["hi"][axis] - site[axis])
        for axis in SPATIAL_COLUMNS
    )


def _squared_length(deltas) -> Column:
    x, y, z = (delta * delta for delta in deltas)
    return x + y + z


def _expand(pairs: DataFrame, side: str, members: DataFrame) -> DataFrame:
    keyed_pairs = pairs.withColumn("cell", col(side)["cell"]).drop(side)
    return lookup(keyed_pairs, members.toDF("cell", side), ["cell"], "inner").drop(
        "cell"
    )
