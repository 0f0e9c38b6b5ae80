"""Near vectors against all pairs."""

import numpy as np

from tallystream.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int, copies string"


def all_pairs(rows, least=0.98):
    links = {i: set() for i in range(len(rows))}
    for i, (_, a, x, *_) in enumerate(rows):
        for j, (_, b, y, *_) in enumerate(rows[:i]):
            if x is None or x != y or not a or not b or len(a) != len(b) or None in a or None in b:
                continue
            v, w = np.array(a, float), np.array(b, float)
            if np.isfinite(v).all() and np.isfinite(w).all() and v.any() and w.any() and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                links[i].add(j)
                links[j].add(i)
    found = []
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - reached:
                reached.add(j)
                todo.append(j)
        low = min(rows[j][0] for j in reached)
        found.append((rows[i][0], len(links[i]), low, low == rows[i][0]))
    return sorted(found)


def test_every_link_is_found(spark):
    rng = np.random.default_rng(10)
    made = []
    for _ in range(60):
        base = rng.normal(size=24)
        for _ in range(rng.integers(1, 14)):
            made.append((base, int(rng.integers(0, 2))))
            base = base + rng.normal(size=24) * rng.choice([0, 0.1, 0.15, 0.25])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 7, [2.0] * 7]
    rows = [(i, np.float32(v * rng.uniform(0.1, 9)).tolist(), label, 0, "") for i, (v, label) in enumerate(made)]
    rows += [(1000 + i, rows[3][1], rows[3][2], 0, "") for i in range(30)]
    rows += [(2000 + i, v, 1, 0, "") for i, v in enumerate(odd * 2)] + [(3000, rows[3][1], None, 0, "")]
    want = all_pairs(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    for block, length in ((1024, 256), (16, 256), (1024, 5), (16, 5)):
        got = sorted(map(tuple, vectors.near_vectors(df, block_rows=block, list_rows=length).collect()))
        assert got == want
    assert sum(r[1] > 0 for r in want) > 100


def test_empty_table_and_null_ids(spark, rows_of):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 2.0], 1, 0, ""), (4, [1.0, 2.0], 1, 0, ""), (None, None, 1, 0, "")]
    assert rows_of(vectors.near_vectors(spark.createDataFrame(rows, SCHEMA))) == [(4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]
