"""Live running values whose frequent keys are split over tasks equal the batch jobs."""

import os

from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from tallystream.plans import startup
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming import jobs, running
from test_streaming import land_in_pieces, run_in_two_stops

ARRIVAL = ["kafka_ts", "kafka_partition", "msg_offset"]


def written(spark, data_root, tmp_path, writer_of):
    staged = land_in_pieces(os.path.join(data_root, "odd", "startup_raw.parquet"), str(tmp_path / "landing"), 4, sort_by=ARRIVAL,
                            ident=["topic", "kafka_partition", "msg_offset"])
    raw = read_topic_stream(spark, "app_startup", landing_path=str(tmp_path / "landing"), max_per_trigger=1)
    make = lambda checkpoint, out: jobs.start(raw, checkpoint, foreach_batch=writer_of(out, str(tmp_path / "totals")))
    return run_in_two_stops(spark, make, staged, str(tmp_path / "ck"), str(tmp_path / "out")).drop("batch_id")


def test_running_counts_and_change_log(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    got = written(spark, data_root, tmp_path, lambda out, totals: running.channel_changes(out, totals, rows_per_bucket=40))
    want = startup.channel_count_changelog(spark, folder).select(got.columns)
    assert not diff_rows(spark_rows(got), spark_rows(want))


def test_one_frequent_channel_keeps_several_tasks_busy(spark, tmp_path):
    rows = [(0, i, "app_startup", i, None, '{"ch":"made up"}') for i in range(2000)]
    batch = spark.createDataFrame(rows, "kafka_partition int, msg_offset long, topic string, s long, msg_key string, value string")
    batch = batch.withColumn("kafka_ts", F.timestamp_seconds("s"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write = running.channel_counts(str(tmp_path / "out"), str(tmp_path / "totals"), 100, lambda df: df.withColumn("task", F.spark_partition_id()))
        write(batch, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = spark.read.parquet(str(tmp_path / "out"))
    assert [(r["msg_offset"] + 1) for r in found.orderBy("cnt").collect()] == [r["cnt"] for r in found.orderBy("cnt").collect()] == list(range(1, 2001))
    assert found.select("task").distinct().count() > 3
