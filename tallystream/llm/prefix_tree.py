"""What conversations share: a tree of their common beginnings, with totals for every subtree.

A node stands for a sequence of first turns, and its members are the conversations that start with it. Totals of
subtrees are found by centroid decomposition, which needs few rounds however deep the tree is. A component is split
at its centroid, the deepest node that has at least half of the component below it. The centroid's total, which is
what its own components add up to, is added along the path from the centroid up to the component's top. Then the
parts are split in turn. Large components are split by joins over all tasks, small ones within a task.

The joins find ancestors without walking the tree: those of a node are the earlier turns of any of its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.operators.ordered import floor_bucket, running_count

#: Nodes of a component that one task may hold.
COMPONENT_NODES = 10_000
#: Turns of a conversation that are sorted in one task.
TURNS_PER_BUCKET = 4096
#: Ids of one list cover a range of this length.
IDS_PER_LIST = 1 << 16


def _top(parent: np.ndarray) -> np.ndarray:
    """Each node's uppermost ancestor; the top ones are their own parents."""
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def subtree_totals(parent: np.ndarray, depth: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Totals of ``values`` (a row per node) over each node's subtree, by centroid decomposition. Top nodes are their
    own parents; ``size`` is the number of nodes in each subtree."""
    totals, size, link, top = np.zeros_like(values), size.copy(), parent.copy(), _top(parent)
    split = np.zeros(len(parent), bool)
    while not split.all():
        heavy = np.nonzero(~split & (2 * size >= size[top]))[0]
        heavy = heavy[np.lexsort((depth[heavy], top[heavy]))]
        centre = heavy[np.append(top[heavy][1:] != top[heavy][:-1], True)]
        above = np.where(link[centre] == centre, -1, link[centre])
        is_centre = np.zeros(len(parent), bool)
        is_centre[centre] = True
        children = np.nonzero(is_centre[link] & ~is_centre)[0]
        owner = link[children]
        link[children], link[centre] = children, centre
        top = _top(link)
        parts = np.zeros_like(values)
        np.add.at(parts, top[~split], values[~split])
        np.add.at(parts, owner, parts[children])
        totals[centre] += parts[centre]
        split[centre] = True
        added, lost = parts[centre], size[centre]
        while (up := above >= 0).any():
            above, added, lost = above[up], added[up], lost[up]
            totals[above] += added
            size[above] -= lost
            above = np.where(link[above] == above, -1, link[above])
    return totals


def _split_large(live: DataFrame, paths: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Splits every component of ``live`` at its centroid: the finished centroids, and the other nodes with their new
    components."""
    heavy = live.where("2 * size >= nodes").groupBy("top").agg(F.max_by(F.struct("node", "conv_id", "depth", "size"), "depth").alias("c"))
    centres = settle(heavy.select("top", F.col("c.node").alias("centre"), F.col("c.conv_id").alias("via"), F.col("c.depth").alias("level"), F.col("c.size").alias("lost")))
    turns = paths.join(centres.select("top", "centre"), F.col("parent") == F.col("centre")).select("top", "conv_id", F.col("node").alias("child"))
    marked = settle(live.join(centres, "top").join(turns, ["top", "conv_id"], "left").withColumn("below", F.expr("depth > level AND child IS NOT NULL")))
    below = marked.where("below OR node = centre").groupBy("top").agg(*[F.sum(n).alias(f"{n}_part") for n in names])
    upward = (paths.join(centres, F.col("conv_id") == F.col("via")).where("depth < level").select("top", "node", F.lit(True).alias("above")))
    after = marked.join(below, "top").join(upward, ["top", "node"], "left").withColumn("above", F.coalesce("above", F.lit(False)))
    gained = [F.expr(f"{n}_total + IF(above OR node = centre, {n}_part, 0)").alias(f"{n}_total") for n in names]
    after = settle(after.select("node", "parent", "conv_id", "depth", F.expr("size - IF(above, lost, 0)").alias("size"), *names, *gained,
                                F.expr("IF(below, child, top)").alias("top"), F.expr("node = centre").alias("done")))
    return after.where("done").select("node", *[f"{n}_total" for n in names]), after.where("NOT done").drop("done")


def rolled_up(nodes: DataFrame, paths: DataFrame, names: list[str], component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """``node`` and, for each of the named long columns, ``<name>_total``, its sum over the node's subtree.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``size`` (nodes of the subtree) and ``conv_id``, a member. ``paths``
    has every member's nodes: ``conv_id``, ``depth``, ``node``, ``parent``."""
    root = nodes.where("parent IS NULL").select(F.col("node").alias("top"))
    live = nodes.select("node", "parent", "conv_id", "depth", "size", *names, *[F.lit(0).cast("long").alias(f"{n}_total") for n in names]).join(F.broadcast(root))
    outs = [f"{n}_total" for n in names]

    def within(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        node, top = column("node"), column("top")
        order = np.argsort(node)
        above = table.column("parent").fill_null(-1).to_numpy()
        parent = np.where(node == top, np.arange(len(node)), order[np.minimum(np.searchsorted(node, above, sorter=order), len(node) - 1)])
        totals = subtree_totals(parent, column("depth"), column("size"), np.stack([column(n) for n in names], axis=1))
        return pa.table({"node": node} | {n: totals[:, i] + column(n) for i, n in enumerate(outs)})

    finished = []
    while True:
        live = settle(live.join(live.groupBy("top").agg(F.count("*").alias("nodes")), "top"))
        small, large = live.where(F.col("nodes") <= component_nodes), live.where(F.col("nodes") > component_nodes)
        groups = F.pmod(F.xxhash64("top"), F.lit(max(1, live.count() // (4 * component_nodes))))
        finished.append(small.groupBy(groups.alias("group")).applyInArrow(within, ", ".join(f"{n} long" for n in ["node", *outs])))
        if large.isEmpty():
            break
        centres, live = _split_large(large, paths, names)
        finished.append(centres)
    every = finished[0]
    for part in finished[1:]:
        every = every.union(part)
    return every


def _running_key(turns: DataFrame) -> DataFrame:
    """Adds ``hi`` and ``lo``, which name the sequence of turns up to each one: what hashes of turn and place give when
    combined by exclusive or."""
    bucket = F.floor(F.col("depth") / TURNS_PER_BUCKET)
    each = turns.withColumn("bucket", bucket).withColumn("a", F.xxhash64(F.lit(1), "depth", "digest")).withColumn("b", F.xxhash64(F.lit(2), "digest", "depth"))
    within = Window.partitionBy("conv_id", "bucket").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = each.groupBy("conv_id", "bucket").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "bucket", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("pa"), F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("pb"))
    return (each.withColumn("a", F.bit_xor("a").over(within)).withColumn("b", F.bit_xor("b").over(within)).join(before, ["conv_id", "bucket"])
            .select("conv_id", "depth", "words", F.col("a").bitwiseXOR(F.col("pa")).alias("hi"), F.col("b").bitwiseXOR(F.col("pb")).alias("lo")))


def id_digests(members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of its ``conv_id`` values in ascending order, joined by commas. Ranges of
    ids become text first, so the task that digests a node reads few rows and holds one at a time."""
    lists = members.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_LIST).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([x[0] for x in made]), pa.array([x[1] for x in made])], ["node", "ends_sha256"])
        for batch in batches:
            made = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node == last:
                    state.update(b",")
                else:
                    if state:
                        made.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                state.update(ids.as_buffer())
            if made:
                yield row()
        if state:
            made = [(last, state.hexdigest())]
            yield row()

    return (lists.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(digest, "node long, ends_sha256 string"))


def prefix_tree(conversations: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included: ``conv_id`` (smallest member) and ``depth``,
    which together name the node, ``parent_conv_id`` (the parent's; null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that need not be read again
    if each node of the subtree is read once for all its members) and ``ends_sha256``, a digest of the ids of members
    that end here.

    ``members`` may name conversations that have no turns, in a column ``id_col``. Ids are whole numbers; rows without
    one are left out. Turns are ordered by number, null first; equal numbers keep one fixed order. Null roles and texts
    count as empty, repeated rows as turns of their own. Other columns, whatever their names, are ignored; an empty
    table gives an empty result.
    """
    number = F.col(turn_col).cast("long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), number.alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.sha2(F.concat(F.hex(F.coalesce(F.col(role_col), F.lit(""))), F.lit(":"), text), 256).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    bucket = floor_bucket(F.coalesce("turn", F.lit(-(2 ** 63)).cast("long")), TURNS_PER_BUCKET)
    ranked = running_count(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "digest"], bucket, out="depth")
    turns = settle(_running_key(ranked.select("conv_id", F.col("depth").cast("long").alias("depth"), "digest", "words")))
    ids = turns.select("conv_id") if members is None else turns.select("conv_id").union(members.select(F.col(id_col).cast("long")).where("conv_id IS NOT NULL"))
    none = F.lit(0).cast("long")
    turns = turns.union(ids.distinct().select("conv_id", *[none.alias(n) for n in ("depth", "words", "hi", "lo")]))
    found = settle(turns.groupBy("depth", "hi", "lo").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
                   .withColumn("node", F.monotonically_increasing_id()))
    at = turns.join(found.select("depth", "hi", "lo", "node", "first_id"), ["depth", "hi", "lo"]).select("conv_id", "depth", "node", "first_id")
    at = settle(at)
    # A conversation names the nodes from some depth on down to its end, as their smallest member.
    ends = at.groupBy("conv_id").agg(F.max("depth").alias("length"), F.min(F.when(F.col("first_id") == F.col("conv_id"), F.col("depth"))).alias("own"))
    up = at.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("first_id").alias("parent_conv_id"))
    paths = settle(at.join(up, ["conv_id", "depth"], "left").join(ends, "conv_id"))
    size = F.greatest(F.expr("length - greatest(depth, coalesce(own, length + 1)) + 1"), none)
    sizes = paths.groupBy("node").agg(F.sum(size).alias("size"))
    parents = paths.where("conv_id = first_id").select("node", "parent", "parent_conv_id")
    children = parents.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = settle(found.withColumnRenamed("first_id", "conv_id").join(sizes, "node").join(parents, "node").join(children, "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", none)).withColumn("leaf", F.expr("IF(n_children = 0, 1L, 0L)"))
                   .withColumn("saved", F.expr("(n_convs - 1) * words")))
    totals = rolled_up(nodes, paths.select("conv_id", "depth", "node", "parent"), ["leaf", "saved"], component_nodes)
    digests = id_digests(paths.where("depth = length").select("node", "conv_id"))
    return nodes.join(totals, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaf_total").alias("n_leaves"), F.col("saved_total").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
