"""Change logs of updating tables, and the sharded rows that they and the running totals rest on."""

import os
from collections import Counter

from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from tallystream.plans import startup
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming import jobs
from tallystream.streaming.latest_rows import LatestRows
from tallystream.streaming.table_changes import table_changes
from test_streaming import land_in_pieces, run_in_two_stops

TABLE = "k string, n long"


def folded(log):
    """The table that a log rebuilds, checked entry by entry."""
    table = Counter()
    for row in sorted(log.collect(), key=lambda r: (r["batch_id"], r["is_add"])):
        values = tuple(v for name, v in row.asDict().items() if name not in ("is_add", "batch_id"))
        table[values] += 1 if row["is_add"] else -1
        assert table[values] in (0, 1)
    return list(table.elements())


def test_window_counts_with_late_records_fold_back_to_the_table(spark, data_root, tmp_path):
    arrival = ["kafka_ts", "kafka_partition", "msg_offset"]
    staged = land_in_pieces(os.path.join(data_root, "odd", "startup_raw.parquet"), str(tmp_path / "landing"), 4, sort_by=arrival,
                            ident=["topic", "kafka_partition", "msg_offset"])
    raw = read_topic_stream(spark, "app_startup", landing_path=str(tmp_path / "landing"), max_per_trigger=1)
    counts = jobs.channel_tumble_count_stream(raw, delay="200000 days")
    make = lambda checkpoint, out: jobs.start(counts, checkpoint, mode="update", foreach_batch=table_changes(
        out, str(tmp_path / "state"), ["ch", "window_start_ms", "window_end_ms"], shards=8))
    log = run_in_two_stops(spark, make, staged, str(tmp_path / "ck"), str(tmp_path / "out"))
    assert log.where("NOT is_add").count() > 0
    want = startup.channel_tumble_count_table(spark, os.path.join(data_root, "odd"))
    assert not diff_rows(folded(log), spark_rows(want.select("ch", "window_start_ms", "window_end_ms", "cnt")))


def test_unchanged_rows_make_no_entry_and_repeated_batches_replace_theirs(spark, tmp_path):
    write = table_changes(str(tmp_path / "log"), str(tmp_path / "state"), ["k"], shards=4)
    batches = [[("a", 1), (None, 1), ("b", None)], [], [("a", 2), (None, 1), ("b", 3)], [("a", 2)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, TABLE), batch_id)
    log = spark.read.parquet(str(tmp_path / "log"))
    assert Counter((r.batch_id, r.is_add, r.k, r.n) for r in log.collect()) == Counter(
        [(0, True, "a", 1), (0, True, None, 1), (0, True, "b", None), (2, False, "a", 1), (2, True, "a", 2), (2, False, "b", None), (2, True, "b", 3)])


def test_complete_tables_withdraw_rows_that_are_gone(spark, tmp_path):
    write = table_changes(str(tmp_path / "log"), str(tmp_path / "state"), ["k"], complete=True, shards=4)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("b", 1)], [], [("a", 5)]]):
        write(spark.createDataFrame(rows, TABLE), batch_id)
    log = spark.read.parquet(str(tmp_path / "log")).select("k", "n", "is_add", "batch_id")
    assert folded(log) == [("a", 5)]
    assert log.where("batch_id = 2").collect() == [("b", 1, False, 2)]


def test_a_batch_rewrites_only_the_shards_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "rows")
    many = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("n"))
    for batch_id, rows in enumerate([many, many.where("n = 7").withColumn("n", F.lit(70).cast("long"))]):
        latest = LatestRows(rows, path, batch_id, ["k"], shards=16)
        touched = latest.shards_of(rows)
        before = latest.read(touched, TABLE)
        latest.write(before.join(rows, "k", "left_anti").union(rows), touched)
    assert len([name for name in os.listdir(f"{path}/rows/1") if name.startswith("shard=")]) == 1
    after = LatestRows(many, path, 2, ["k"])
    got = after.read(set(range(16)), TABLE)
    assert got.count() == 1000 and got.agg(F.sum("n")).first()[0] == sum(range(1000)) + 63
