"""Near-duplicate vectors by product quantisation, without losing a link.

Vectors are compared inside their label by cosine. Equal vectors count as one. Centres split the rest into
lists. A list stores each vector with a code: the nearest of 256 patterns for each part of its difference from
the centre. A vector that visits the list multiplies itself with the patterns once and adds up the products for
each code it meets. That gives its distance to the coded vector; with the coding error it rules out nearly all
others exactly. What is left is compared in full.

Which lists a vector has to visit follows from geometry. Two near vectors in different lists lie on both sides
of the border between the centres, so one of them is within half their angle of it. That one visits the other's
list, and the link counts for both. The number of lists grows with the table, so lists stay short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tallystream.llm.shared import connected_components, local_roots, settle
from tallystream.sources.tables import read_table

MIN_COSINE = 0.98
#: Vectors that centres and patterns are fitted on at most, those with the smallest hashes.
SAMPLE_ROWS = 20_000
PARTS, PATTERNS = 8, 256
#: Vectors of a label that a list holds on average. There is at most one list for every 4 sampled vectors, so
#: tables of many millions of vectors call for a larger sample.
LIST_ROWS = 256
#: Vectors in a block of a list that one comparison holds; longer lists have several blocks.
BLOCK_ROWS = 1024
SEED = 5


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (centres ** 2).sum(1)
    return np.concatenate([np.argmin(squares - 2 * rows[i:i + 1024] @ centres.T, axis=1) for i in range(0, len(rows), 1024)] or [np.zeros(0, int)])


def _centres(rows: np.ndarray, count: int, unit: bool = False) -> np.ndarray:
    """Centres of ``rows`` by a few turns of k-means, of length 1 if ``unit``."""
    centres = rows[np.random.default_rng(SEED).permutation(len(rows))[:count]].copy()
    for _ in range(8):
        near = _nearest(rows, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        if unit:
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


class Codebook:
    """Centres of length 1 for the lists, and patterns for each part of the differences from them."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, max(1, lists), unit=True)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = [p for p in np.array_split(np.arange(sample.shape[1]), PARTS) if len(p)]
        self.patterns = [_centres(rest[:, p], PATTERNS) for p in self.parts]

    def place(self, rows: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row: its list, its code there, and whether it has to visit each of the lists."""
        scores = rows @ self.centres.T
        home = np.argmax(scores, axis=1)
        gap = np.sqrt(np.maximum(2 - 2 * self.centres[home] @ self.centres.T, 0))
        visits = scores.max(axis=1, keepdims=True) - scores <= gap * math.sqrt((1 - min_cosine) / 2) + 1e-7
        visits[np.arange(len(rows)), home] = True
        rest = rows - self.centres[home]
        return home, np.stack([_nearest(rest[:, p], q) for p, q in zip(self.parts, self.patterns)], axis=1).astype(np.uint8), visits

    def possible(self, asking: np.ndarray, stored: np.ndarray, codes: np.ndarray, centre: int, min_cosine: float) -> np.ndarray:
        """For each pair, whether the distance by codes and the coding error leave it possible."""
        coded, products = np.tile(self.centres[centre], (len(stored), 1)), np.zeros((len(stored), len(asking)))
        for part, patterns, code in zip(self.parts, self.patterns, codes.T):
            coded[:, part] += patterns[code]
            products += (patterns @ asking[:, part].T)[code]
        products += asking @ self.centres[centre]
        reach = math.sqrt(2 - 2 * min_cosine) + np.linalg.norm(stored - coded, axis=1) + 1e-6
        return (2 * products >= (1 + (coded ** 2).sum(1) - reach ** 2)[:, None]).T


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, sample_rows: int = SAMPLE_ROWS, list_rows: int = LIST_ROWS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of its label with at least that cosine),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is its own).

    Vectors without a label, null or empty ones, those of zeros and those with null, infinite or undefined parts
    link with nothing; neither do vectors of different lengths. Repeated rows count as vectors of their own.
    Other columns of the input, whatever their names, are ignored; an empty table gives an empty result.
    """
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    marked = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
              .withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))))
    groups = settle(marked.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    size = groups.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("pairs"), F.max("width").alias("width")).first()
    ids = marked.select("vec_id", "node")
    if not size.n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = groups.orderBy(F.xxhash64("node", F.lit(SEED))).limit(sample_rows).select("vector").toArrow()
    lists = min(int(size.pairs / size.n / list_rows), sample.num_rows // 4)
    book = vectors.sparkSession.sparkContext.broadcast(Codebook(_units(sample.column(0).combine_chunks(), size.width), lists))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                home, codes, visits = book.value.place(_units(part.column("vector"), size.width), min_cosine)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in placed.names[:-3]), pa.array(home), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array([np.nonzero(v)[0] for v in visits], pa.list_(pa.int64()))], placed.names)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = _units(table.column("vector").combine_chunks(), size.width)
        node, copies, home = (table.column(n).to_numpy() for n in ("node", "copies", "home"))
        asks = table.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        asking, stored, place = np.nonzero(asks)[0], np.nonzero(~asks)[0], table.column("list")[0].as_py()
        kept = table.filter(pa.array(~asks))
        codes = np.frombuffer(b"".join(kept.column("code").to_pylist()), np.uint8).reshape(len(stored), -1)
        q, s = np.nonzero(book.value.possible(rows[asking], rows[stored], codes, place, min_cosine))
        near = np.concatenate([np.einsum("ij,ij->i", rows[asking[q[i:i + 65536]]], rows[stored[s[i:i + 65536]]]) >= min_cosine
                               for i in range(0, len(q), 65536)] or [np.zeros(0, bool)])
        near &= node[asking[q]] != node[stored[s]]
        q, s = q[near], s[near]
        # A stored vector that visits the other's list counts the link there; for one that does not, it counts here.
        lists = len(book.value.centres)
        visited = kept.column("visits").combine_chunks()
        visited = np.repeat(np.arange(len(stored)), visited.value_lengths().to_numpy()) * lists + visited.flatten().to_numpy()
        back = ~np.isin(s * lists + home[asking[q]], visited)
        q, s = asking[q], stored[s]
        nodes, at = np.unique(node, return_inverse=True)
        found = np.zeros(len(nodes), np.int64)
        np.add.at(found, at[q], copies[s])
        np.add.at(found, at[s[back]], copies[q[back]])
        root = local_roots(at[q], at[s], len(nodes))
        some = (found > 0) | (root != np.arange(len(nodes)))
        return pa.table({"a": nodes[some], "b": nodes[root[some]], "near": found[some]})

    rows = groups.select("node", "label", "vector", "copies")
    placed = StructType(rows.schema.fields + [StructField("home", LongType()), StructField("code", BinaryType()), StructField("visits", ArrayType(LongType()))])
    light = settle(rows.mapInArrow(place, placed).withColumn("width", F.size("vector")))
    cell = ["label", "width", "list"]
    blocks = lambda rows: F.ceil(F.count("*") / rows).cast("int")
    stored = light.withColumn("list", F.col("home"))
    asking = light.withColumn("list", F.explode("visits")).withColumns({"code": F.lit(None), "visits": F.lit(None)})
    parts = settle(stored.groupBy(cell).agg(blocks(block_rows).alias("stored_blocks")).join(
        asking.groupBy(cell).agg(blocks(4 * block_rows).alias("asking_blocks")), cell))
    mine = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    pairs = stored.join(parts, cell).select("*", mine("stored_blocks").alias("s"), all_of("asking_blocks").alias("q"), F.lit(False).alias("asks")).union(
        asking.join(parts, cell).select("*", all_of("stored_blocks").alias("s"), mine("asking_blocks").alias("q"), F.lit(True).alias("asks")))
    links = settle(pairs.select(*cell, "s", "q", "node", "vector", "copies", "home", "code", "visits", "asks").groupBy(*cell, "s", "q").applyInArrow(
        compare, "a long, b long, near long"))
    near = links.groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("near"))
    rooted = (groups.select("node", "copies", "first_id").join(near, "node", "left").join(connected_components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return ids.join(named.select("node", "copies", "near", "component"), "node", "left").select(
        "vec_id", (F.coalesce("near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
