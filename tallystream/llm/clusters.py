"""k-means over embeddings in exact integer arithmetic, by popcounts of bit planes.

A vector of 64 components is stored as bit planes: one 64-bit word holds the same bit of all components. The dot
product of two vectors is then a weighted sum of popcounts, one for each pair of their planes. Nothing is rounded,
so distances, ties and centroids come out the same however the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.sources.tables import read_table

WIDTH = 64
SCALE = 256
CLUSTERS, ROUNDS, SEED = 40, 5, 2
#: Scaled components are kept within plus and minus this, so that a squared distance fits a long.
LARGEST = 1 << 26
#: Vectors compared with all centroids at once.
COMPARED_AT_ONCE = 2048


def plane_weights(planes: int) -> np.ndarray:
    """What each plane of two's-complement numbers is worth; the last one is the sign."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``planes`` 64-bit words."""
    bits = [np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for p in range(planes)]
    return np.concatenate(bits, axis=1)


def from_planes(words: np.ndarray) -> np.ndarray:
    """The integers that :func:`to_planes` packed."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(*words.shape, 8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits.astype(np.int64), plane_weights(words.shape[1]))


def squared_distances(words: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row to each centroid, both given as planes."""
    weights = plane_weights(words.shape[1])
    dots, own, theirs = np.zeros((len(words), len(centroids)), np.int64), np.zeros(len(words), np.int64), np.zeros(len(centroids), np.int64)
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            dots += a * b * np.bitwise_count(words[:, i, None] & centroids[None, :, j]).astype(np.int64)
            own += a * b * np.bitwise_count(words[:, i] & words[:, j]).astype(np.int64)
            theirs += a * b * np.bitwise_count(centroids[:, i] & centroids[:, j]).astype(np.int64)
    return own[:, None] - 2 * dots + theirs[None]


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``vec_id`` and ``planes`` of the usable vectors, and how many planes each has."""
    usable = (F.size("vector") == WIDTH) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST - 1)))).cast("long")
    whole = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
             .where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform("vector", scaled).alias("whole")))
    ends = whole.agg(F.max(F.array_max("whole")).alias("high"), F.min(F.array_min("whole")).alias("low")).first()
    planes = 1 + max(int(ends.high or 0), ~int(ends.low or 0), 0).bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            words = [w.tobytes() for w in to_planes(rows, planes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["vec_id", "planes"])

    return settle(whole.mapInArrow(pack, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, planes binary")), planes


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the batch: where it starts, its planes, nearest centroids (the first of equals) and distances."""
    words = np.frombuffer(b"".join(x.as_py() for x in batch.column("planes")), np.uint64).reshape(batch.num_rows, -1)
    for start in range(0, len(words), COMPARED_AT_ONCE):
        part = words[start:start + COMPARED_AT_ONCE]
        away = squared_distances(part, centroids)
        near = away.argmin(axis=1)
        yield start, part, near, away[np.arange(len(part)), near]


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round. Tasks add up their vectors; one row per cluster reaches the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, part, near, _ in _nearest(batch, centroids):
                np.add.at(sums, near, from_planes(part))
                counts += np.bincount(near, minlength=len(centroids))
        some = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    totals = packed.mapInArrow(add_up, "cluster long, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums")).collect()
    rows = from_planes(centroids)
    for total in totals:
        rows[total.cluster] = np.array(total.sums) // total.n
    return to_planes(rows, centroids.shape[1])


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, ``distance`` (squared, between components times 256, rounded
    down), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the final centroid's components, joined by commas.

    The first centroids are the vectors whose ids have the smallest SHA-256 with the seed; with fewer vectors there
    are fewer clusters. Vectors that are null, not of 64 components, or hold null or non-finite ones have no row.
    Scaled components beyond 2**26 count as 2**26; a sum of distances that no long holds is null. Repeated rows count
    each time. Other columns, whatever their names, are ignored; an empty table gives an empty result.
    """
    packed, planes = packed_vectors(vectors, id_col, vector_col)
    ranked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(ranked.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(bytes(r.planes) for r in first), np.uint64).reshape(-1, planes)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part, near, away in _nearest(batch, centroids):
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(start, len(part)), pa.array(near.astype(np.int32)), pa.array(away)],
                                                 ["vec_id", "cluster", "distance"])

    placed = settle(packed.mapInArrow(assign, f"vec_id {packed.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"))
    names = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(from_planes(centroids).tolist())]
    # One row per cluster.
    totals = (placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
              .select("cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), F.sum("sum").over(Window.partitionBy()).try_cast("long").alias("inertia"))
              .join(vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster"))
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
