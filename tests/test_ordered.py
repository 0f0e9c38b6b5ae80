"""Running counts, running sums and count windows against brute force, across buckets."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tallystream.operators.ordered import (count_window, floor_bucket, running_count,
                                           running_max_global, running_sum)


def brute_running(rows):
    seen, out = {}, {}
    for seq, key, value in sorted(rows):
        cnt, total = seen.get(key, (0, 0))
        seen[key] = (cnt + 1, total + value)
        out[seq] = seen[key]
    return out


def test_count_window_with_ones_and_ramp(spark):
    df = spark.createDataFrame([(i, "c", i) for i in range(1, 14)], "seq long, ch string, n long")
    ones = count_window(df, ["ch"], ["seq"], floor_bucket(F.col("seq"), 3), size=10, slide=2)
    assert sorted((r["ordinal"], r["total"]) for r in ones.collect()) == \
        [(2, 2), (4, 4), (6, 6), (8, 8), (10, 10), (12, 10)]
    ramp = count_window(df, ["ch"], ["seq"], floor_bucket(F.col("seq"), 3), size=10, slide=2, value="n")
    assert sorted((r["ordinal"], r["total"]) for r in ramp.collect()) == \
        [(2, 3), (4, 10), (6, 21), (8, 36), (10, 55), (12, 75)]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None, "A"]), st.integers(-5, 50)),
                min_size=1, max_size=60),
       st.integers(1, 7))
def test_running_values_match_brute_force(spark, items, width):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(items)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    bucket = floor_bucket(F.col("seq"), width)
    want = brute_running(rows)
    for recount in (False, True):
        counted = {r["seq"]: r["cnt"]
                   for r in running_count(df, ["k"], ["seq"], bucket, recount_input=recount).collect()}
        assert counted == {s: c for s, (c, _) in want.items()}
        summed = running_sum(df, ["k"], ["seq"], bucket, value="v", out="acc", position="pos",
                             recount_input=recount).collect()
        assert {r["seq"]: (r["pos"], r["acc"]) for r in summed} == want


def test_hot_key_over_many_buckets(spark):
    rng = random.Random(7)
    rows = [(i, "hot" if rng.random() < 0.6 else rng.choice(["x", "y", None]), 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r["seq"]: r["cnt"] for r in running_count(df, ["k"], ["seq"], floor_bucket(F.col("seq"), 97)).collect()}
    assert got == {s: c for s, (c, _) in brute_running(rows).items()}


def test_count_window_general_weights_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = count_window(df, ["k"], ["seq"], floor_bucket(F.col("seq"), 13), size=4, slide=3, value="v")
    want = set()
    history = {}
    for seq, key, value in rows:
        history.setdefault(key, []).append(value)
        vals = history[key]
        if len(vals) % 3 == 0:
            want.add((key, len(vals), sum(vals[-4:])))
    assert {(r["k"], r["ordinal"], r["total"]) for r in got.collect()} == want


def test_global_running_max(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(-100, 100)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r["seq"]: r["m"] for r in running_max_global(df, ["seq"], floor_bucket(F.col("seq"), 37), "v", "m").collect()}
    best, want = None, {}
    for seq, v in rows:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_running_reduce_with_ufuncs_matches_brute_force(spark):
    import numpy as np

    from tallystream.operators.ordered import running_reduce

    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(-20, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    for combine, op in ((np.add, lambda a, b: a + b), (np.maximum, max), (np.minimum, min)):
        got = running_reduce(df, ["k"], ["seq"], floor_bucket(F.col("seq"), 17), "v", combine, "r")
        acc, want = {}, {}
        for seq, key, value in rows:
            acc[key] = value if key not in acc else op(acc[key], value)
            want[seq] = acc[key]
        assert {r["seq"]: r["r"] for r in got.collect()} == want


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-20_000, 40_000)), min_size=1, max_size=80),
       st.integers(1, 9), st.integers(1, 4), st.integers(1, 12))
def test_count_window_and_lateness_match_brute_force(spark, items, size, slide, width):
    from tallystream.operators.lateness import late_rows

    rows = [(seq, key, ts) for seq, (key, ts) in enumerate(items)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long")
    bucket = floor_bucket(F.col("seq"), width)
    fired = count_window(df, ["k"], ["seq"], bucket, size=size, slide=slide)
    want, seen = set(), {}
    for seq, key, _ in rows:
        seen[key] = seen.get(key, 0) + 1
        if seen[key] % slide == 0:
            want.add((key, seen[key], min(seen[key], size)))
    assert {(r["k"], r["ordinal"], r["total"]) for r in fired.collect()} == want

    late = late_rows(df, ["seq"], bucket, "ts", 5000)
    expected, best = set(), None
    for seq, _, ts in rows:
        end = ts - ts % 5000 + 5000
        if best is not None and end - 1 <= best:
            expected.add((seq, best, end))
        best = ts if best is None else max(best, ts)
    assert {(r["seq"], r["watermark_ms"], r["window_end_ms"]) for r in late.collect()} == expected
