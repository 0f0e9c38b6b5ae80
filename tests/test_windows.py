"""Tumbling, sliding and session windows on edge rows built here."""

from pyspark.sql import functions as F

from tallystream.functions.keyed_line import decode_keyed_lines
from tallystream.operators.windows import session_windows, sliding, tumbling

LINES = ["a 1000", "b 4999", "b 5000", "a 6000", "b 3000 spare", "a 11001", "a", "a  7", "a x"]


def decoded(spark):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(LINES)], "line_id long, value string")
    return decode_keyed_lines(df, keep=["line_id", "value"])


def test_rejects(spark):
    rows = decoded(spark).where(~F.col("valid")).orderBy("line_id").collect()
    assert [r["value"] for r in rows] == ["a", "a  7", "a x"]


def test_tumbling_carries_first_arrived_time(spark):
    rows = decoded(spark).where("valid")
    out = tumbling(rows, ["key"], "ts", 5000, [F.sum("n").cast("long").alias("cnt")],
                   first_col="ts", arrival="line_id")
    assert {tuple(r) for r in out.collect()} == {
        ("a", 0, 5000, 1000, 1), ("a", 5000, 10000, 6000, 1), ("a", 10000, 15000, 11001, 1),
        ("b", 0, 5000, 4999, 2), ("b", 5000, 10000, 5000, 1)}


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    rows = decoded(spark).where("valid")
    for per_bucket in (1, 2, 1000):
        out = session_windows(rows, ["key"], "ts", 5000, arrival="line_id", count_col="n",
                              first_col="ts", rows_per_bucket=per_bucket)
        assert {tuple(r) for r in out.collect()} == {
            ("a", 1000, 11000, 1000, 2), ("a", 11001, 16001, 11001, 1), ("b", 3000, 10000, 4999, 3)}


def test_sliding_windows(spark):
    df = spark.createDataFrame([(1, "k", 10000), (2, "k", 11500)], "line_id long, key string, ts long")
    out = sliding(df, ["key"], "ts", 5000, 1000, [F.count(F.lit(1)).alias("cnt")])
    assert sorted((r["window_start_ms"], r["window_end_ms"], r["cnt"]) for r in out.collect()) == [
        (6000, 11000, 1), (7000, 12000, 2), (8000, 13000, 2), (9000, 14000, 2), (10000, 15000, 2),
        (11000, 16000, 1)]
    arrival = spark.createDataFrame([(1, "k", 12000), (2, "k", 13000)], "line_id long, key string, ts long")
    out = sliding(arrival, ["key"], "ts", 10000, 3000, [F.count(F.lit(1)).alias("cnt")])
    assert sorted((r["window_start_ms"], r["window_end_ms"], r["cnt"]) for r in out.collect()) == [
        (3000, 13000, 1), (6000, 16000, 2), (9000, 19000, 2), (12000, 22000, 2)]


def test_negative_times_use_floor(spark):
    df = spark.createDataFrame([(1, "k", -1), (2, "k", -5000), (3, "k", -5001)], "line_id long, key string, ts long")
    out = tumbling(df, ["key"], "ts", 5000, [F.count(F.lit(1)).alias("cnt")])
    assert sorted((r["window_start_ms"], r["cnt"]) for r in out.collect()) == [(-10000, 1), (-5000, 2)]


def test_sessions_match_brute_force_with_many_buckets(spark):
    import random
    rng = random.Random(11)
    rows, t = [], 0
    for i in range(600):
        t += rng.choice([0, 1, 4999, 5000, 5001, 20000])
        rows.append((i, rng.choice(["hot", "hot", "hot", "c", None]), t))
    rows += [(600 + i, key, ts) for i, (_, key, ts) in enumerate(rows[:30])]  # lines sent twice
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "line_id long, key string, ts long")
    out = session_windows(df, ["key"], "ts", 5000, arrival="line_id", first_col="ts", rows_per_bucket=9)
    want = set()
    for key in {"hot", "c", None}:
        mine = sorted((ts, lid) for lid, k, ts in rows if k == key)
        group = [mine[0]]
        for item in mine[1:]:
            if item[0] - group[-1][0] > 5000:
                want.add((key, group[0][0], group[-1][0] + 5000, min(group, key=lambda x: x[1])[0], len(group)))
                group = []
            group.append(item)
        want.add((key, group[0][0], group[-1][0] + 5000, min(group, key=lambda x: x[1])[0], len(group)))
    assert {tuple(r) for r in out.collect()} == want


def test_extreme_times_do_not_abort_windows(spark):
    from tallystream.operators.lateness import late_rows
    from tallystream.operators.ordered import floor_bucket

    lines = ["k 9223372036854775807", "k -9223372036854775808", "k 5", "k 9223372036854775000"]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_id long, value string")
    rows = decode_keyed_lines(df, keep=["line_id"]).where("valid")
    assert rows.count() == 4
    count = [F.count(F.lit(1)).alias("cnt")]
    assert tumbling(rows, ["key"], "ts", 5000, count).agg(F.sum("cnt")).first()[0] == 4
    assert sliding(rows, ["key"], "ts", 5000, 1000, count).count() > 0
    sessions = session_windows(rows, ["key"], "ts", 5000, arrival="line_id", rows_per_bucket=1)
    assert sessions.agg(F.sum("cnt")).first()[0] == 4
    late = late_rows(rows, ["line_id"], floor_bucket(F.col("line_id"), 2), "ts", 5000)
    assert {r["line_id"] for r in late.collect()} == {2, 3}
