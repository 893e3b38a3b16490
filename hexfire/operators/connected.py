"""Connected components of a graph held as DataFrames (label = smallest node id).

Each round every node takes the smallest label among itself and its neighbours, then
jumps to its label's label (pointer jumping), which shortens long chains
geometrically.  Rounds repeat until no label changes; every round's labels are
checkpointed to the shared checkpoint folder so the lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hexfire.session import ensure_checkpoint_dir


def label_components(nodes: DataFrame, edges: DataFrame, group_cols=()) -> DataFrame:
    """Component label of every node.

    ``nodes`` has the group columns and ``node``; ``edges`` has the group columns,
    ``src`` and ``dst`` (both directions present).  Components never cross groups.
    Returns the group columns, ``node`` and ``label``.
    """
    g = list(group_cols)
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select(*g, "node", F.col("node").alias("label")).distinct().checkpoint()
    edges = edges.select(*g, "src", "dst").checkpoint()
    if edges.limit(1).count() == 0:
        return labels
    while True:
        from_nbrs = edges.join(
            labels.select(*g, F.col("node").alias("src"), F.col("label").alias("nl")), on=g + ["src"]
        ).select(*g, F.col("dst").alias("node"), F.col("nl").alias("label"))
        best = labels.unionByName(from_nbrs).groupBy(*g, "node").agg(F.min("label").alias("label"))
        jump = best.join(
            best.select(*g, F.col("node").alias("label"), F.col("label").alias("ll")), on=g + ["label"], how="left"
        ).select(*g, "node", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        new_labels = jump.checkpoint()
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), on=g + ["node"])
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels


def smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to ``n`` - 1 the smallest node that it reaches over the links (a, b).

    Of two linked trees the one with the larger root is hung below the other root, all at once, and then every
    node below its root.
    """
    root = np.arange(n)
    while (apart := root[a] != root[b]).any():
        one, other = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root


def whole_tiles(batches: Iterator[pa.RecordBatch], keys: list[str], most: int = 1_000_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables of about ``most`` rows that end where a tile ends, each with a running
    number of its row's tile."""
    held, rows = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
            if rows < most:
                continue
        if not rows:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        codes = [table.column(k).combine_chunks().dictionary_encode("encode").indices.to_numpy() for k in keys]
        tile = np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in codes], axis=0))
        stop = rows if batch is None else int(np.searchsorted(tile, tile[-1]))
        if stop:
            yield table.slice(0, stop), tile[:stop]
        held, rows = table.slice(stop).to_batches(), rows - stop


def label_tiled_components(nodes: DataFrame, edges: DataFrame, tile_of, group_cols=()) -> DataFrame:
    """Connected components of a spatially local graph, solved tile by tile.

    ``nodes`` has the group columns and ``node``; ``edges`` has the group columns,
    ``src`` and ``dst`` (both directions).  Each tile of each group is solved by itself, with
    the edges inside it; a tile holds a bounded number of nodes.  Returns the group columns,
    ``node`` and ``label`` (smallest node id of the component).

    ``tile_of`` is a function from a node column to its tile, or a list of such
    functions from fine to coarse: components crossing the tiles of one level are
    merged at the next level, and only edges that cross the coarsest tiles go through
    the iterative rounds of :func:`label_components`.
    """
    levels = list(tile_of) if isinstance(tile_of, (list, tuple)) else [tile_of]
    return _label_level(nodes, edges, levels, list(group_cols))


def _label_level(nodes: DataFrame, edges: DataFrame, levels, group_cols) -> DataFrame:
    """One tile level: components inside tiles, then merge across tile borders."""
    tile_of = levels[0]
    g = list(group_cols)
    nt = nodes.select(*[F.col(c).alias(c) for c in g], F.col("node"), tile_of(F.col("node")).alias("_tile"))
    ed = edges.select(*[F.col(c).alias(c) for c in g], "src", "dst")
    inner = ed.where(tile_of(F.col("src")) == tile_of(F.col("dst")))
    cross = ed.where(tile_of(F.col("src")) != tile_of(F.col("dst")))

    # nodes as edges to themselves, and the edges inside tiles
    pairs = nt.select(*g, "_tile", F.col("node").alias("a"), F.col("node").alias("b")).unionByName(
        inner.select(*g, tile_of(F.col("src")).alias("_tile"), F.col("src").alias("a"), F.col("dst").alias("b"))
    )
    out_schema = StructType(
        [f for f in nt.schema.fields if f.name in g]
        + [StructField("node", LongType(), False), StructField("local", LongType(), False)]
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile in whole_tiles(batches, [*g, "_tile"]):
            ends = np.concatenate([rows.column("a").to_numpy(), rows.column("b").to_numpy()])
            known, place = np.unique(ends, return_inverse=True)
            # a node can be in several groups, so it is told apart by its tile too
            own, first, place = np.unique(np.tile(tile, 2) * len(known) + place, return_index=True, return_inverse=True)
            root = smallest_reached(place[: rows.num_rows], place[rows.num_rows :], len(own))
            node = known[own % len(known)]
            group = rows.select(g).take(pa.array(first % rows.num_rows))
            yield from pa.Table.from_arrays([*group.columns, pa.array(node), pa.array(node[root])], [*g, "node", "local"]).to_batches()

    ensure_checkpoint_dir(nodes.sparkSession)
    local = pairs.repartition(*g, "_tile").sortWithinPartitions(*g, "_tile").mapInArrow(solve, out_schema).checkpoint()

    la = local.select(*[F.col(c).alias(c) for c in g], F.col("node").alias("src"), F.col("local").alias("la"))
    lb = local.select(*[F.col(c).alias(c) for c in g], F.col("node").alias("dst"), F.col("local").alias("lb"))
    border = (
        cross.join(la, on=g + ["src"])
        .join(lb, on=g + ["dst"])
        .where(F.col("la") != F.col("lb"))
        .select(*g, F.col("la").alias("src"), F.col("lb").alias("dst"))
        .distinct()
    )
    border = border.checkpoint()
    if border.limit(1).count() == 0:
        return local.select(*g, "node", F.col("local").alias("label"))
    border_nodes = border.select(*g, F.col("src").alias("node")).distinct()
    if len(levels) > 1:
        merged = _label_level(border_nodes, border, levels[1:], g)
    else:
        merged = label_components(border_nodes, border, g)
    m = merged.select(*[F.col(c).alias(c) for c in g], F.col("node").alias("local"), F.col("label").alias("_m"))
    out = local.join(m, on=g + ["local"], how="left")
    return out.select(*g, "node", F.coalesce(F.col("_m"), F.col("local")).alias("label"))

