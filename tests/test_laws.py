"""Laws the jobs obey on the landed tables (real and dirty samples)."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from tallystream.plans import keyed, startup, words
from tallystream.sinks.files import read_csv, write_csv

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(params=SAMPLES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_routes_partition_the_records(spark, folder):
    records = startup.decode_startup_messages(spark, folder)
    apple = startup.route_select(spark, folder, "apple")
    other = startup.route_select(spark, folder, "other")
    assert apple.join(other, ["kafka_partition", "msg_offset"]).count() == 0
    assert not diff_rows(spark_rows(apple.unionByName(other)), spark_rows(records))
    totals = {r["route"]: r["cnt"] for r in startup.route_totals(spark, folder).collect()}
    assert totals["apple"] + totals["other"] == records.count()


def test_rejects_and_records_cover_distinct_records(spark, folder):
    decoded = startup.decode_startup_messages(spark, folder).select("kafka_partition", "msg_offset")
    rejects = startup.startup_rejects(spark, folder).select("kafka_partition", "msg_offset")
    assert decoded.join(rejects, ["kafka_partition", "msg_offset"]).count() == 0
    distinct = startup.land_startup_topic(spark, folder).count()
    assert decoded.count() + rejects.count() == distinct


def test_change_log_folds_to_totals(spark, folder):
    log = startup.channel_count_changelog(spark, folder)
    folded = (log.groupBy("ch").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt")))
                                    .alias("cnt")))
    assert not diff_rows(spark_rows(folded), spark_rows(startup.channel_totals(spark, folder)))
    per_group = log.groupBy("ch").agg(F.count(F.lit(1)).alias("rows"),
                                      F.sum(F.col("is_add").cast("int")).alias("adds"))
    assert per_group.where("rows <> 2 * adds - 1").count() == 0


def test_running_counts_agree(spark, folder):
    running = startup.channel_running_count(spark, folder)
    reduced = startup.channel_running_reduce(spark, folder)
    assert not diff_rows(spark_rows(running), spark_rows(reduced))
    adds = startup.channel_count_adds(spark, folder).where("ch IS NOT NULL")
    assert not diff_rows(spark_rows(adds), spark_rows(running.where("ch IS NOT NULL")))
    gaps = running.groupBy("ch").agg(F.count(F.lit(1)).alias("n"), F.max("cnt").alias("m"),
                                     F.countDistinct("cnt").alias("d"))
    assert gaps.where("n <> m OR n <> d").count() == 0


def test_count_window_rows_per_channel(spark, folder):
    fired = startup.channel_count_window(spark, folder).groupBy("ch").agg(F.count(F.lit(1)).alias("rows"))
    records = startup.decode_startup_messages(spark, folder).groupBy("ch").agg(F.count(F.lit(1)).alias("r"))
    joined = records.join(fired, records["ch"].eqNullSafe(fired["ch"]), "left")
    assert joined.where(F.coalesce(F.col("rows"), F.lit(0)) != F.floor(F.col("r") / 2)).count() == 0


def test_window_counts_add_up(spark, folder):
    valid = keyed.decode_keyed_lines(spark, folder).count()
    assert keyed.keyed_tumbling_sum(spark, folder).agg(F.sum("cnt")).first()[0] == valid
    assert keyed.keyed_session_sum(spark, folder).agg(F.sum("cnt")).first()[0] == valid
    assert keyed.keyed_sliding_sum(spark, folder).agg(F.sum("cnt")).first()[0] == 5 * valid
    non_null = startup.decode_startup_messages(spark, folder).where("ch IS NOT NULL").count()
    assert startup.channel_tumble_count_table(spark, folder).agg(F.sum("cnt")).first()[0] == non_null


def test_sessions_are_disjoint_and_long_enough(spark, folder):
    sessions = keyed.keyed_session_sum(spark, folder)
    assert sessions.where("window_end_ms - window_start_ms < 5000").count() == 0
    w = F.lag("window_end_ms").over(Window.partitionBy("key").orderBy("window_start_ms"))
    overlapping = sessions.withColumn("prev_end", w).where("window_start_ms <= prev_end")
    assert overlapping.count() == 0


def test_table_and_sql_windows_are_identical(spark, folder):
    table = startup.channel_tumble_count_table(spark, folder)
    sql = startup.channel_tumble_count_sql(spark, folder)
    assert not diff_rows(spark_rows(table), spark_rows(sql))


def test_word_counts_round_trip_through_csv(spark, folder, tmp_path):
    counts = words.word_count_csv(spark, folder)
    write_csv(counts, str(tmp_path / "wc"))
    back = read_csv(spark, str(tmp_path / "wc"), "word string, cnt long")
    assert not diff_rows(spark_rows(back), spark_rows(counts))
    running = words.running_word_count(spark, folder).groupBy("word").agg(F.max("running_cnt").alias("cnt"))
    assert not diff_rows(spark_rows(running), spark_rows(counts))


def test_lag_is_log_end_minus_commit(spark, folder):
    lag = startup.consumer_group_lag(spark, folder)
    assert lag.where("lag <> log_end_offset - committed_offset").count() == 0


def test_tumbling_tap_lines(spark, folder):
    windows = keyed.keyed_tumbling_sum(spark, folder).count()
    lines = [r["line"] for r in keyed.keyed_tumbling_tap_lines(spark, folder).collect()]
    assert sum(line.startswith("sumtotal> (") for line in lines) == windows
    assert sum(line.startswith("sum> (") for line in lines) == windows


def test_csv_is_read_back_by_other_readers(spark, tmp_path):
    import csv

    words = ['q"x', "back\\slash", "a,b", "cr\rx", '"', "plain"]
    write_csv(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, cnt int").coalesce(1), str(tmp_path / "out"))
    part, = (tmp_path / "out").glob("part-*")
    with open(part, newline="", encoding="utf-8") as file:
        assert [tuple(r) for r in csv.reader(file)] == [(w, str(i)) for i, w in enumerate(words)]


def test_extreme_event_times_pass_through_the_windows(spark, tmp_path):
    from pyspark.sql import functions as F

    from tallystream.plans import startup
    from tallystream.sources.topic import LANDED_SCHEMA

    times = [5_000, 2 ** 63 - 1, -2 ** 63]
    rows = [(0, i, "app_startup", None, None, '{"ch":"a","ts":%d}' % ts) for i, ts in enumerate(times)]
    raw = spark.createDataFrame(rows, LANDED_SCHEMA).withColumn("kafka_ts", F.timestamp_seconds(F.col("msg_offset") + 1_772_000_000))
    raw.write.parquet(str(tmp_path / "startup_raw.parquet"))
    table, sql = (sorted(map(tuple, job(spark, str(tmp_path)).collect()), key=repr)
                  for job in (startup.channel_tumble_count_table, startup.channel_tumble_count_sql))
    assert table == sql and len(table) == 3
    whole = {r.window_start_ms: (r.records, r.dropped) for r in startup.channel_window_completeness(spark, str(tmp_path)).collect()}
    assert whole[0] == (1, 0) and whole[None] == (1, 1)
