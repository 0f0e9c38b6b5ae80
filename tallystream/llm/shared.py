"""Steps that several corpus jobs share: cutting lineage and connected components."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """This session's folder for checkpoints and intermediate files. A configured ``spark.checkpoint.dir`` is used as
    it is. Without one, a local session gets a temporary folder; a cluster must name a folder
    that all its executors share."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs
    a reread and later steps start from here."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def local_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to size-1 joined by the links left-right: each node's smallest reachable node."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with the links ``a``-``b``: columns ``node`` and ``root``,
    the smallest node that it reaches. Nodes without a link to another node have no row.

    Alternates two steps until every component is a star around its smallest node: each node hands
    its larger neighbours to its smallest one, then its smaller neighbours. The rounds grow with
    the logarithm of a component's size. Minima are aggregated before they are shuffled, and the
    joins can be split, so a node may have any number of links.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .where("hi != lo").distinct())
    while not _all_stars(edges):
        ends = edges.selectExpr("hi AS u", "lo AS v").union(edges.selectExpr("lo AS u", "hi AS v"))
        lowest = ends.groupBy("u").agg(F.min("v").alias("m"))
        edges = (ends.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo")).distinct())
        lowest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        handed = edges.join(lowest, "hi").where("lo != m").selectExpr("lo AS hi", "m AS lo")
        edges = settle(handed.union(lowest.selectExpr("hi", "m AS lo")).distinct())
    return edges.selectExpr("hi AS node", "lo AS root")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every upper node has one link and is no other node's lower one."""
    roles = edges.selectExpr("hi AS node", "1 AS up", "0 AS down").union(
        edges.selectExpr("lo AS node", "0 AS up", "1 AS down"))
    return roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 OR (up = 1 AND down = 1)").isEmpty()


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to at most ``most``, or one item if larger."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def texts(column) -> Iterable[str]:
    """An Arrow string column as Python strings, null as the empty text."""
    return (x.as_py() or "" for x in column)
