"""The archive by day over several runs, and findings of the topic audit. All records are made up."""

import os
import random
from itertools import groupby

from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from tallystream.plans import topic_care
from tallystream.plans.startup import startup_raw
from test_device_history import topic


def files_of(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_late_records_join_their_day_and_repeated_runs_add_nothing(spark, tmp_path):
    path = str(tmp_path / "archive")
    long_text = "no date " * 60
    first = [(0, {"logDate": "2020-01-01"}), (1, {"logDate": "2020-01-02"}), (2, {"logDate": long_text}), (3, {"logDate": "", "ts": 0})]
    topic_care.archive_startups(topic(spark, first), path)
    before = files_of(path)
    topic_care.archive_startups(topic(spark, [*first, (4, {"logDate": "2020-01-01"})]), path)
    added = files_of(path) - before
    assert before <= files_of(path) and {os.path.basename(os.path.dirname(name)) for name in added} == {"day_folder=2020-01-01"}
    got = {(row.day, row.msg_offset) for row in topic_care.read_archive(spark, path).collect()}
    assert got == {("2020-01-01", 0), ("2020-01-02", 1), (long_text, 2), ("1970-01-01", 3), ("2020-01-01", 4)}


def test_reading_a_day_opens_its_files_only(spark, tmp_path):
    path = str(tmp_path / "archive")
    topic_care.archive_startups(topic(spark, [(i, {"logDate": f"2020-01-0{i % 5 + 1}"}) for i in range(20)]), path)
    day = topic_care.read_archive(spark, path, "2020-01-03")
    assert {row.msg_offset for row in day.collect()} == {2, 7, 12, 17}
    opened = {os.path.basename(os.path.dirname(row.name)) for row in day.select(F.input_file_name().alias("name")).distinct().collect()}
    assert opened == {"day_folder=2020-01-03"}


def test_a_run_broken_off_leaves_each_record_once(spark, data_root, tmp_path):
    raw, path = startup_raw(spark, os.path.join(data_root, "odd")), str(tmp_path / "archive")
    topic_care.archive_startups(raw.where("msg_offset % 2 = 0"), path)
    topic_care.archive_startups(raw, path)
    want = topic_care.startup_daily_archive(spark, os.path.join(data_root, "odd"))
    assert not diff_rows(spark_rows(topic_care.read_archive(spark, path)), spark_rows(want))


def test_findings_of_the_audit(spark):
    values = {3: "a", 4: "a", 7: "a", 8: "b", 9: None, 10: None, 12: "c", 13: "c"}
    rows = [("t", 0, offset, "key" if offset < 13 else None, value) for offset, value in values.items()] + [("t", 0, 8, "key", "b")] * 2
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, value string")
    for rows_per_bucket in (1, 1000):
        got = {tuple(row)[2:] for row in topic_care.audit(raw, rows_per_bucket).collect()}
        assert got == {("missing", 5, 6, 2), ("missing", 11, 11, 1), ("redelivered", 8, 8, 2), ("retry", 3, 7, 2)}


AUDITED = "topic string, kafka_partition int, msg_offset long, msg_key string, value string"


def findings_by_search(rows):
    place = lambda row: row[:2]
    for partition, group in groupby(sorted(set(rows), key=lambda row: row[:3]), key=place):
        group = list(group)
        for one, two in zip(group, group[1:]):
            if two[2] - one[2] > 1:
                yield *partition, "missing", one[2] + 1, two[2] - 1, two[2] - one[2] - 1
        yield from ((*partition, "redelivered", row[2], row[2], rows.count(row) - 1) for row in group if rows.count(row) > 1)
        while group:
            run = [row for i, row in enumerate(group) if i == 0 or row[4] is not None and all(other[3:] == group[0][3:] for other in group[:i + 1])]
            if len(run) > 1:
                yield *partition, "retry", run[0][2], run[-1][2], len(run) - 1
            group = group[len(run):]


def test_findings_equal_a_plain_search(spark):
    draw = random.Random(5)
    rows = [("t", partition, offset, draw.choice([None, "", "k"]) if offset % 4 == 0 else "k", draw.choice([None, "", "v", "v", "v"]))
            for partition in (0, 1) for offset in range(120) if draw.random() < 0.8]
    rows += draw.choices(rows, k=40)
    for rows_per_bucket in (7, 1000):
        got = topic_care.audit(spark.createDataFrame(rows, AUDITED), rows_per_bucket).collect()
        assert sorted(map(tuple, got)) == sorted(findings_by_search(rows))
    assert topic_care.audit(spark.createDataFrame([], AUDITED)).collect() == []


def test_the_audit_shuffles_records_from_one_scan(spark, data_root):
    found = topic_care.audit(startup_raw(spark, os.path.join(data_root, "odd")))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan and plan.count("FileScan") == 1
