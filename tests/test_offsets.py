"""Consumer-group positions: current commits, pending records, lag, Kafka start offsets."""

import datetime as dt
import json

from tallystream.sources.topic import consumer_lag, current_commits, pending_records, starting_offsets_json

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Commit history made up for the test: a retried commit, a tie on time, a manual reset, a
# partition without a commit of the job's group, and another group.
COMMITS = [
    ("startup_app", "app_startup", 0, 10, T0, None),
    ("startup_app", "app_startup", 0, 10, T0, None),
    ("startup_app", "app_startup", 0, 30, T0 + dt.timedelta(minutes=5), ""),
    ("startup_app", "app_startup", 0, 12, T0 + dt.timedelta(minutes=9), "reset"),
    ("startup_app", "app_startup", 1, 4, T0 + dt.timedelta(minutes=9), None),
    ("startup_app", "app_startup", 1, 6, T0 + dt.timedelta(minutes=9), None),
    ("audit_reader", "app_startup", 2, 3, T0, None),
    ("startup_app", "other_topic", 2, 0, T0, None),
]
OFFSETS_SCHEMA = ("group_id string, topic string, kafka_partition int, committed_offset long, "
                  "committed_at timestamp, metadata string")
RAW_SCHEMA = "kafka_partition int, msg_offset long, topic string, kafka_ts timestamp, msg_key string, value string"


def tables(spark):
    offsets = spark.createDataFrame(COMMITS, OFFSETS_SCHEMA)
    rows = [(p, o, "app_startup", T0, None, f"v{p}-{o}") for p in range(3) for o in range(0, 40, 2)]
    rows.append((0, 12, "app_startup", T0, None, "v0-12"))  # delivered twice
    return spark.createDataFrame(rows, RAW_SCHEMA), offsets


def test_current_commit_is_latest_then_largest(spark):
    _, offsets = tables(spark)
    got = {(r["group_id"], r["kafka_partition"]): r["committed_offset"]
           for r in current_commits(offsets, topic="app_startup").collect()}
    assert got == {("startup_app", 0): 12, ("startup_app", 1): 6, ("audit_reader", 2): 3}


def test_pending_records_follow_the_reset_and_skip_uncommitted_partitions(spark):
    raw, offsets = tables(spark)
    got = sorted((r["kafka_partition"], r["msg_offset"])
                 for r in pending_records(raw, offsets, "startup_app", "app_startup").collect())
    assert got == [(0, o) for o in range(12, 40, 2)] + [(1, o) for o in range(6, 40, 2)]


def test_lag_and_start_offsets(spark):
    raw, offsets = tables(spark)
    lag = {(r["group_id"], r["kafka_partition"]): (r["log_end_offset"], r["lag"])
           for r in consumer_lag(raw, offsets, "app_startup").collect()}
    assert lag == {("startup_app", 0): (39, 27), ("startup_app", 1): (39, 33), ("audit_reader", 2): (39, 36)}
    start = json.loads(starting_offsets_json(spark, offsets, "startup_app", "app_startup", partitions=range(3)))
    assert start == {"app_startup": {"0": 12, "1": 6, "2": -1}}
