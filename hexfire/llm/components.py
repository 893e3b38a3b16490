"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of one type; direction, repeats, nulls and self-links do not matter.
    In each round a node takes the smallest label around it and then that label's own label, so
    rounds grow with the logarithm of a chain's length.  A hub's links are only joined and
    aggregated, never gathered, and each round is written to the shared folder.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    edges = saved(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    state = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        around = edges.join(state.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label", F.lit(None).cast(state.schema["label"].dataType).alias("old"))
        best = saved(
            state.select("node", "label", F.col("label").alias("old")).union(around).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")),
            "labels",
        )
        further = best.select(F.col("node").alias("label"), F.col("label").alias("next"))
        state = saved(best.join(further, "label").select("node", F.least("label", "next").alias("label"), (F.least("label", "next") < F.col("old")).alias("moved")), "labels")
        if state.where("moved").isEmpty():
            return state.select("node", F.col("label").alias("component"))
        state = state.drop("moved")
