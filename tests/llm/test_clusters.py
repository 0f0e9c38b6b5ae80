"""k-means by popcounts equals a plain integer k-means."""

import hashlib

import numpy as np
import pytest

from tallystream.llm.clusters import LARGEST, cluster_vectors, embedding_clusters, from_planes, squared_distances, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string, planes int"


def plain_k_means(vectors, clusters, rounds, seed=2):
    """Nearest centroids by arithmetic on Python integers, for (id, components) rows."""
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in vectors]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(rows, key=lambda r: digest(f"{seed}:{r[0]}"))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, those in members.items():
            centroids[k] = [sum(x) // len(those) for x in zip(*those)]
    found = [(i, *nearest(v)) for i, v in rows]
    inertia = {k: sum(d for _, d, at in found if at == k) for k in range(clusters)}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(",".join(map(str, centroids[k])))) for i, d, k in found)


def test_planes_give_exact_distances():
    numbers = np.random.default_rng(1).integers(-900, 900, (30, 64))
    words = to_planes(numbers, 11)
    assert (from_planes(words) == numbers).all()
    want = ((numbers[:, None] - numbers[None, :7]) ** 2).sum(axis=2)
    assert (squared_distances(words, words[:7]) == want).all()


@pytest.mark.parametrize("clusters", [3, 40])
def test_equals_plain_k_means(spark, rows_of, clusters):
    random = np.random.default_rng(7)
    vectors = [(i, (random.normal(size=64) + i % 4).astype(np.float32).tolist()) for i in range(120)]
    vectors += [(200 + i, vectors[5][1]) for i in range(30)]
    df = spark.createDataFrame([(*v, "x", 1) for v in vectors], SCHEMA).repartition(5)
    assert rows_of(cluster_vectors(df, clusters=clusters)) == sorted(plain_k_means(vectors, clusters, 5), key=repr)


def test_whole_table(spark, rows_of, tmp_path):
    vectors = [(i, [float(i % 5)] * 63 + [-0.001]) for i in range(50)]
    spark.createDataFrame([(*v, "x", 1) for v in vectors], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert rows_of(found) == sorted(plain_k_means(vectors, 40, 5), key=repr)


def test_unusable_vectors_have_no_row(spark, rows_of):
    odd = [(1, None), (2, []), (3, [1.0] * 63), (4, [1.0] * 63 + [None]), (5, [float("nan")] * 64), (6, [float("inf")] * 64),
           (7, [1.0] * 64), (7, [1.0] * 64), (None, [1.0] * 64), (8, [3e38] * 64)]
    found = rows_of(cluster_vectors(spark.createDataFrame([(*v, "x", 1) for v in odd], SCHEMA), clusters=2))
    assert sorted(str(r[0]) for r in found) == ["7", "7", "8", "None"]
    assert all(0 <= r[2] <= 64 * (2 * LARGEST) ** 2 for r in found)


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
