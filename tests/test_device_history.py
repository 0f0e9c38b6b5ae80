"""The device history under late records and reruns, and persons against a plain search. All records are made up."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from tallystream.plans import device_history as histories
from tallystream.plans.startup import startup_raw

RAW = "topic string, kafka_partition int, msg_offset long, ts long, value string"


def topic(spark, records):
    rows = [("app_startup", 0, offset, offset, json.dumps(record)) for offset, record in records]
    return spark.createDataFrame(rows, RAW).select("topic", "kafka_partition", "msg_offset", F.timestamp_seconds("ts").alias("kafka_ts"), "value")


def startup(ts, uid, mid="m"):
    return {"mid": mid, "uid": uid, "ts": ts}


def test_late_records_split_and_join_periods(spark, tmp_path):
    write = histories.history_writer(str(tmp_path), shards=4, rows_per_bucket=2)
    batches = [
        ([(0, startup(10, "a")), (1, startup(40, "a")), (2, startup(10, "z", "other"))], [(10, None, "a")]),
        ([(3, startup(20, "b"))], [(10, 20, "a"), (20, 40, "b"), (40, None, "a")]),
        ([(3, startup(20, "b")), (1, startup(40, "a"))], [(10, 20, "a"), (20, 40, "b"), (40, None, "a")]),
        ([(4, startup(20, "a"))], [(10, None, "a")]),
        ([(5, startup(5, None))], [(5, 10, None), (10, None, "a")]),
        ([], [(5, 10, None), (10, None, "a")]),
    ]
    for batch_id, (records, want) in enumerate(batches):
        write(topic(spark, records), batch_id)
        history = histories.read_history(spark, str(tmp_path), batch_id)
        got = history.where("mid = 'm'").orderBy("valid_from").select("valid_from", "valid_to", "uid").collect()
        assert [tuple(row) for row in got] == want
        assert history.where("mid = 'other'").count() == 1


def test_history_does_not_depend_on_the_order_of_batches(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    raw, write = startup_raw(spark, folder), histories.history_writer(str(tmp_path), shards=4)
    for batch_id, part in enumerate((2, 0, 1)):
        write(raw.where(F.pmod("msg_offset", F.lit(3)) == part), batch_id)
    assert not diff_rows(spark_rows(histories.read_history(spark, str(tmp_path), 2)), spark_rows(histories.device_history(spark, folder)))


def test_each_batch_is_read_once(spark, tmp_path):
    write, rows_read = histories.history_writer(str(tmp_path), shards=4), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    for batch_id in range(2):
        records = topic(spark, [(batch_id * 50 + i, startup(i + 1, f"u{batch_id}", f"m{i % 7}")) for i in range(50)])
        write(records.mapInArrow(counted, records.schema), batch_id)
        assert rows_read.value == 50 * (batch_id + 1)


def test_odd_records_of_the_first_and_of_later_batches(spark, tmp_path):
    write = histories.history_writer(str(tmp_path), shards=4)
    odd = [(0, startup(10, "a", None)), (1, startup(10, "a", "")), (2, startup(0, "a")), (3, startup(None, "a")), (4, None),
           (5, startup(10, "a")), (5, startup(10, "a")), (6, startup(10, None)), (7, startup(20, None)), (8, startup(30, ""))]
    for batch_id, records in enumerate(([], odd, odd)):
        write(topic(spark, records), batch_id)
    got = histories.read_history(spark, str(tmp_path), 2).select("mid", "valid_from", "valid_to", "uid").collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == [("", 10, None, "a"), ("m", 10, 30, None), ("m", 30, None, "")]


def test_devices_of_few_records_take_one_shuffle(spark):
    rows = [(mid, ts, (None if ts % 5 == 0 else "u" * (ts // 4 % 3),)) for mid in (None, "", "a", "b") for ts in range(-20, 20)]
    moments = spark.createDataFrame(rows, "mid string, ts long, traits struct<uid string>")
    whole, cut = histories.periods(moments), histories.periods(moments, rows_per_bucket=6)
    shuffles = lambda found: found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(whole) == 1 < shuffles(cut)
    assert whole.dtypes == cut.dtypes and not diff_rows(spark_rows(whole), spark_rows(cut))


def persons_by_search(pairs):
    users, devices = defaultdict(set), defaultdict(set)
    for mid, uid in pairs:
        if mid:
            devices[mid] |= {uid} if uid else set()
            if uid:
                users[uid].add(mid)
    for start in devices:
        group, waiting = {start}, [start]
        while waiting:
            new = {m for u in devices[waiting.pop()] for m in users[u]} - group
            group |= new
            waiting += new
        yield start, min(group, key=str.encode), len(group), len({u for m in group for u in devices[m]})


@pytest.mark.parametrize("pairs", [
    [(f"m{i:03}", f"u{i}") for i in range(60)] + [(f"m{i + 1:03}", f"u{i}") for i in range(59)],
    [(f"m{i}", "shared") for i in range(50)] + [("alone", None), ("alone", ""), ("", "shared"), (None, "shared"), ("M1", "Shared"), ("m1 ", "own"), ("m1", "shared")],
    [(f"é{i % 7}", f"u{i % 11}") for i in range(5)] + [("\U0001F600", "x"), ("～", "x"), ("b", "u1"), ("b", "x")],
    [],
], ids=["chain", "hub", "code points", "empty"])
def test_persons_equal_a_plain_search(spark, tmp_path, pairs):
    got = histories.persons(spark.createDataFrame(pairs, "mid string, uid string"), str(tmp_path / "work"))
    assert sorted(map(tuple, got.collect())) == sorted(persons_by_search(pairs))


def test_persons_of_the_topic(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pairs = histories.deliveries(startup_raw(spark, folder), fields=["mid", "uid"]).select("mid", "uid").distinct().collect()
    assert sorted(map(tuple, histories.linked_devices(spark, folder).collect())) == sorted(persons_by_search(pairs))
