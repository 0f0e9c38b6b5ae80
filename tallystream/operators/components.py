"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """For the undirected links ``a``-``b``: each linked ``node`` with ``root``, the smallest node of its group. Nodes without a
    link to another node have no row.

    Every turn hands a node's larger neighbours to its smallest one, then its smaller ones, until nothing changes;
    the turns grow with the logarithm of a group's size. Each turn is written to ``folder``, which all
    executors must share, so a lost executor costs a reread.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi != lo").distinct()
    layout, before = edges.schema, None
    for turn in count():
        edges.write.parquet(f"{folder}/turn-{turn}")
        edges = links.sparkSession.read.schema(layout).parquet(f"{folder}/turn-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now
        ends = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        smallest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lo"))
        handed = ends.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), "lo").distinct()
        kept = handed.groupBy("hi").agg(F.min("lo").alias("least"))
        rest = handed.join(kept, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = rest.union(kept).distinct()
