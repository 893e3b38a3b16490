"""Cells of areas as sets of mixed resolution: a cell stands for all cells within it that the area has."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfire.functions import _hexgrid as grid
from hexfire.functions.cells import cell_parent
from hexfire.session import stored

CELL = "h3_10_id"
PENTAGONS = np.flatnonzero(grid.BC_IS_PENT).tolist()


def cells_within(cell: Column, res: int, finest: int = 10) -> Column:
    """How many cells of resolution ``finest`` a cell of resolution ``res`` has: seven times as many with each
    finer resolution, but a pentagon lacks one of its seven parts."""
    steps = finest - res
    digits = F.shiftright(cell, 3 * (grid.MAX_RES - res)).bitwiseAND((1 << 3 * res) - 1)
    pentagon = F.shiftright(cell, 45).bitwiseAND(127).isin(PENTAGONS) & (digits == 0)
    return F.when(pentagon, 1 + 5 * (7**steps - 1) // 6).otherwise(7**steps).cast("long")


def compact(cells: DataFrame, keys: list[str], cell: str = CELL, finest: int = 10) -> DataFrame:
    """The smallest set of cells of any resolution that covers the cells of each area, and nothing else.

    ``cells`` has ``keys``, which tell areas apart, and cells of resolution ``finest``; repeats do not matter.
    Returns ``keys``, ``cell_id`` and ``resolution``.  Each cell counts towards all its ancestors at once, with
    counts combined before they are shuffled; an ancestor with all its cells is whole, and it stays if the one
    above it is not.
    """
    known = stored(cells.select(*keys, F.col(cell).alias("cell_id")).where("cell_id IS NOT NULL").distinct(), "cells")
    above = lambda res: cell_parent("cell_id", res - 1) if res else F.lit(None).cast("long")
    levels = F.array(*[F.struct(cell_parent("cell_id", r).alias("cell_id"), above(r).alias("parent"), F.lit(r).alias("resolution")) for r in range(finest)])
    counts = known.select(*keys, F.explode(levels).alias("a")).select(*keys, "a.*").groupBy(*keys, "cell_id", "parent", "resolution").count()
    expected = reduce(lambda rest, r: F.when(F.col("resolution") == r, cells_within(F.col("cell_id"), r, finest)).otherwise(rest), range(finest), F.lit(None).cast("long"))
    whole = stored(counts.where(F.col("count") == expected).drop("count"), "whole-cells")
    every = whole.union(known.select(*keys, "cell_id", above(finest).alias("parent"), F.lit(finest).alias("resolution")))
    parents = whole.select(*keys, F.col("cell_id").alias("parent"))
    return every.join(parents, [*keys, "parent"], "left_anti").select(*keys, "cell_id", "resolution")


def areas_with(cells: DataFrame, masks: DataFrame, cell: str = CELL, finest: int = 10) -> DataFrame:
    """The rows of ``cells`` with each area of the compact ``masks`` that has their cell: all columns of both but
    the mask's cell and resolution."""
    chain = F.array(*[cell_parent(cell, r) for r in range(finest)], F.col(cell))
    found = cells.withColumn("_at", F.explode(chain)).join(masks.drop("resolution").withColumnRenamed("cell_id", "_at"), "_at")
    return found.drop("_at")
