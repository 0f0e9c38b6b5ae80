"""SimHash near-duplicates against a plain brute-force version."""

import random
import re

import numpy as np
import xxhash

from tallystream.llm import simhash
from tallystream.llm.shared import connected_components


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius=3):
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                parent[max(find(i), find(j))] = min(find(i), find(j))
    low = {}
    for i, x in enumerate(ids):
        low[find(i)] = min(low.get(find(i), x), x)
    return [low[find(i)] for i in range(len(ids))]


def test_documents_match_brute_force(spark, rows_of):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one two", "ONE TWO", "a b c d", "É x Y z", "x " * 3000]
    for _ in range(20):
        words = [rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(3, 120))]
        for _ in range(3):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    ids = list(range(100, 100 + len(texts)))
    df = spark.createDataFrame([(t, i, "x", 0) for i, t in zip(ids, texts)], "text string, doc_id long, bits string, root int")
    prints = [plain_fingerprint(t) for t in texts]
    want = sorted(zip(ids, (f"{p:016x}" for p in prints), plain_components(ids, prints)), key=repr)
    assert rows_of(simhash.near_duplicates(df)) == want


def test_every_close_pair_is_joined_also_in_large_buckets(spark):
    rng = random.Random(6)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3, 4, 5))))
            values.add(value)
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    want = dict(zip(values, plain_components(values, [v % (1 << 64) for v in values])))
    df = spark.createDataFrame([(v,) for v in values], "bits long")
    for most in (4096, 6):
        links = simhash.fingerprint_links(df, bucket_rows=most)
        got = dict.fromkeys(values) | {r.node: r.root for r in connected_components(links).collect()}
        assert {v: v if r is None else r for v, r in got.items()} == want


def test_other_radii():
    rng = random.Random(7)
    base = rng.getrandbits(64)
    values = np.array([base] + [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 9)], np.uint64)
    for radius in (0, 1, 2, 4, 5):
        got = {int(x) for pair in simhash.near_links(values[[0, k]], np.array([2]), radius) for x in pair[0]} \
            if (k := radius) else set()
        assert bool(got) == bool(radius)
        assert not [1 for a, _ in simhash.near_links(values[[0, radius + 1]], np.array([2]), radius) if len(a)]


def test_empty_table_and_odd_ids(spark, rows_of):
    schema = "doc_id long, text string"
    assert rows_of(simhash.near_duplicates(spark.createDataFrame([], schema))) == []
    df = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "other words stand here")], schema)
    got = [(i, c) for i, _, c in rows_of(simhash.near_duplicates(df))]
    assert sorted(got, key=repr) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert rows_of(simhash.keep_one_of_each(df)) == [(7, "a b c d"), (None, "a b c d"), (None, "other words stand here")]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 901)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {901: 900}
