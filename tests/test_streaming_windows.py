"""Event-time windows in a stream: watermark drops, sessions, and multi-output batches."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tallystream.sources.lines import KEYED_LINE_SCHEMA, stream_landed_rows
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming import jobs, outputs


TOPIC_ARROW = pa.schema([("kafka_partition", pa.int32()), ("msg_offset", pa.int64()), ("topic", pa.string()),
                         ("kafka_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()),
                         ("value", pa.string())])
LINES_ARROW = pa.schema([("line_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                         ("value", pa.string())])


def land_batches(folder, batches, make_row, schema=LINES_ARROW):
    os.makedirs(folder, exist_ok=True)
    line_id = 0
    for i, batch in enumerate(batches):
        rows = []
        for item in batch:
            line_id += 1
            rows.append(make_row(line_id, item))
        path = os.path.join(folder, f"b-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def keyed_row(line_id, ts):
    return {"line_id": line_id, "received_at": None, "value": f"k {ts}"}


def test_zero_delay_watermark_drops_rows_of_closed_windows(spark, tmp_path):
    landing = str(tmp_path / "lines")
    land_batches(landing, [[1000, 7000], [2000], [3000, 6000], [12000]], keyed_row)
    lines = stream_landed_rows(spark, landing, KEYED_LINE_SCHEMA, max_files_per_trigger=1)
    query = jobs.start(jobs.keyed_tumbling_stream(lines), str(tmp_path / "ck"), mode="append",
                       fmt="memory", query_name="late_tumble")
    query.processAllAvailable()
    query.stop()
    emitted = sorted((r["window_start_ms"], r["window_end_ms"], r["cnt"])
                     for r in spark.table("late_tumble").collect())
    # Spark judges lateness against the previous micro-batch's watermark: 2000 is kept,
    # 3000 is dropped (its window has closed), 6000 is kept (its window is still open), and
    # [10000, 15000) stays open because nothing moves the watermark past it.
    assert emitted == [(0, 5000, 2), (5000, 10000, 2)]


def test_session_stream_emits_complete_sessions(spark, tmp_path):
    landing = str(tmp_path / "sessions")
    land_batches(landing, [[1000, 6000], [11001], [30000], [60000]], keyed_row)
    lines = stream_landed_rows(spark, landing, KEYED_LINE_SCHEMA, max_files_per_trigger=1)
    query = jobs.start(jobs.keyed_session_stream(lines), str(tmp_path / "ck"), mode="append",
                       fmt="memory", query_name="sessions")
    query.processAllAvailable()
    query.stop()
    got = sorted(tuple(r) for r in spark.table("sessions").collect())
    assert got == [("k", 1000, 11000, 1000, 2), ("k", 11001, 16001, 11001, 1), ("k", 30000, 35000, 30000, 1)]


def test_decoded_and_rejects_outputs(spark, tmp_path):
    landing = str(tmp_path / "topic")
    messages = ['{"ch":"a","ts":5}', "{bad", '{"ch":"b"}', "", None, '{"ts":"soon"}']

    def topic_row(offset, value):
        return {"kafka_partition": 0, "msg_offset": offset, "topic": "app_startup",
                "kafka_ts": None, "msg_key": None, "value": value}

    land_batches(landing, [messages[:3], messages[3:]], topic_row, TOPIC_ARROW)
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    query = jobs.start(raw, str(tmp_path / "ck"),
                       foreach_batch=outputs.decoded_and_rejects(str(tmp_path / "dec"), str(tmp_path / "rej")))
    query.processAllAvailable()
    query.stop()
    decoded = sorted((r["msg_offset"], r["ch"], r["ts"]) for r in spark.read.parquet(str(tmp_path / "dec")).collect())
    rejects = sorted((r["msg_offset"], r["value"]) for r in spark.read.parquet(str(tmp_path / "rej")).collect())
    assert decoded == [(1, "a", 5), (3, "b", 0)]
    assert rejects == [(2, "{bad"), (4, ""), (5, None), (6, json.dumps({"ts": "soon"}).replace(" ", ""))]


# Start-up records made up for the test.
START_UP_RECORDS = [
    {"mid": "m1", "uid": "u1", "ch": "appstore", "ts": 1000},
    {"mid": "m2", "uid": "u2", "ch": "web", "ts": 2000},
    {"mid": "m3", "uid": "u3", "ch": "appstore", "ts": 9999},
    {"mid": "m1", "uid": "u1", "ch": "appstore", "ts": 10000},
    {"mid": "m4", "uid": "u4", "ch": "AppStore", "ts": 12000},
    {"mid": "m5", "uid": "u5", "ch": "web", "ts": 31000},
]


def topic_rows(offset, record):
    import datetime as dt
    return {"kafka_partition": 0, "msg_offset": offset, "topic": "app_startup",
            "kafka_ts": dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset),
            "msg_key": None, "value": json.dumps(record)}


def test_sql_and_table_tumbling_streams_agree(spark, tmp_path):
    landing = str(tmp_path / "topic")
    land_batches(landing, [START_UP_RECORDS[:3], START_UP_RECORDS[3:5], START_UP_RECORDS[5:]],
                 topic_rows, TOPIC_ARROW)
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    table = jobs.start(jobs.channel_tumble_count_stream(raw), str(tmp_path / "ck1"),
                       fmt="memory", query_name="tumble_table")
    table.processAllAvailable()
    table.stop()
    raw2 = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    sql = jobs.start(jobs.channel_tumble_count_stream_sql(spark, raw2, "startup_stream"),
                     str(tmp_path / "ck2"), fmt="memory", query_name="tumble_sql")
    sql.processAllAvailable()
    sql.stop()
    want = [("AppStore", 10000, 20000, 1), ("appstore", 0, 10000, 2), ("appstore", 10000, 20000, 1),
            ("web", 0, 10000, 1)]
    assert sorted(tuple(r) for r in spark.table("tumble_table").collect()) == want
    assert sorted(tuple(r) for r in spark.table("tumble_sql").collect()) == want


def test_hash_store_stream_holds_final_totals(spark, tmp_path):
    from test_sinks import FileHashClient, fold_hash

    landing = str(tmp_path / "topic")
    land_batches(landing, [START_UP_RECORDS[:2], START_UP_RECORDS[2:4], START_UP_RECORDS[4:]],
                 topic_rows, TOPIC_ARROW)
    folder = str(tmp_path / "hash")
    os.makedirs(folder)
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    query = jobs.start(jobs.channel_totals_stream(raw), str(tmp_path / "ck"), mode="update",
                       foreach_batch=outputs.hash_store(lambda: FileHashClient(folder)))
    query.processAllAvailable()
    query.stop()
    assert fold_hash(folder) == {"channel_sum": {"appstore": "3", "web": "2", "AppStore": "1"}}


def test_landing_stream_replayed_from_scratch_adds_nothing(spark, tmp_path):
    landing = str(tmp_path / "topic")
    records = START_UP_RECORDS + START_UP_RECORDS[:2]
    land_batches(landing, [records[:4], records[4:]], lambda i, r: topic_rows((i - 1) % 6 + 1, r),
                 TOPIC_ARROW)
    table = str(tmp_path / "landed")
    for run in range(2):
        raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
        query = jobs.start(raw, str(tmp_path / f"ck{run}"), foreach_batch=outputs.landing_table(spark, table))
        query.processAllAvailable()
        query.stop()
    assert spark.read.parquet(table).count() == 6


def test_group_commits_let_a_restart_resume(spark, tmp_path):
    from tallystream.sources.topic import pending_stream

    landing = str(tmp_path / "topic")
    land_batches(landing, [START_UP_RECORDS[:3], START_UP_RECORDS[3:]], topic_rows, TOPIC_ARROW)
    offsets = str(tmp_path / "offsets")
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    first = jobs.start(raw.where("msg_offset <= 3"), str(tmp_path / "ck1"),
                       foreach_batch=outputs.commit_offsets(spark, offsets, "startup_app"))
    first.processAllAvailable()
    first.stop()
    # A fresh query (no checkpoint) resumes from the group's commits.
    raw = read_topic_stream(spark, "app_startup", landing_path=landing)
    resumed = pending_stream(raw, spark.read.parquet(offsets), "startup_app", "app_startup")
    query = jobs.start(resumed, str(tmp_path / "ck2"), fmt="memory", query_name="resumed")
    query.processAllAvailable()
    query.stop()
    assert sorted(r["msg_offset"] for r in spark.table("resumed").collect()) == [4, 5, 6]


def test_sliding_stream_emits_every_window_once(spark, tmp_path):
    landing = str(tmp_path / "lines")
    sentinel = 10 ** 12  # a far-future line that moves the watermark past every real window
    land_batches(landing, [[10000, 11500], [sentinel]], keyed_row)
    lines = stream_landed_rows(spark, landing, KEYED_LINE_SCHEMA, max_files_per_trigger=1)
    query = jobs.start(jobs.keyed_sliding_stream(lines), str(tmp_path / "ck"), mode="append",
                       fmt="memory", query_name="sliding_live")
    query.processAllAvailable()
    query.stop()
    got = sorted((r["window_start_ms"], r["window_end_ms"], r["first_ts"], r["cnt"])
                 for r in spark.table("sliding_live").where(f"window_start_ms < {sentinel - 5000}").collect())
    assert got == [(6000, 11000, 10000, 1), (7000, 12000, 10000, 2), (8000, 13000, 10000, 2),
                   (9000, 14000, 10000, 2), (10000, 15000, 10000, 2), (11000, 16000, 11500, 1)]


def test_keyed_lines_and_rejects_outputs(spark, tmp_path):
    landing = str(tmp_path / "lines")
    # Socket lines made up for the test, valid and not.
    values = ["a 1000", "a", "b 5 spare", "a  7", "c 1.5", " d 3", "e -4", "f 99999999999999999999"]
    land_batches(landing, [values[:4], values[4:]], lambda i, v: {"line_id": i, "received_at": None, "value": v})
    lines = stream_landed_rows(spark, landing, KEYED_LINE_SCHEMA, max_files_per_trigger=1)
    writer = outputs.keyed_lines_and_rejects(str(tmp_path / "ok"), str(tmp_path / "rejects"))
    query = jobs.start(lines, str(tmp_path / "ck"), foreach_batch=writer)
    query.processAllAvailable()
    query.stop()
    ok = sorted((r["line_id"], r["key"], r["ts"], r["n"]) for r in spark.read.parquet(str(tmp_path / "ok")).collect())
    rejects = sorted(r["line_id"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert ok == [(1, "a", 1000, 1), (3, "b", 5, 1), (7, "e", -4, 1)]
    assert rejects == [2, 4, 5, 6, 8]


def test_an_old_copy_does_not_move_the_commit_back(spark, tmp_path):
    from tallystream.sources.topic import current_commits

    path = str(tmp_path / "offsets")
    write = outputs.commit_offsets(spark, path, "startup_app")
    for batch_id, offset in enumerate([2, 0, 5]):
        write(spark.createDataFrame([("app_startup", 0, offset)], "topic string, kafka_partition int, msg_offset long"), batch_id)
        current = current_commits(spark.read.parquet(path)).first().committed_offset
        assert current == (3, 3, 6)[batch_id]


def test_open_windows_count_every_row_and_extreme_times_pass(spark, tmp_path):
    landing = str(tmp_path / "topic")
    batches = [[7_000], [8_000], [3_000, 2 ** 63 - 1, -2 ** 63], [40_000]]
    records = [[(10 * i + j, {"ch": "a", "ts": ts}) for j, ts in enumerate(batch)] for i, batch in enumerate(batches)]
    table = [{"topic": "app_startup", "kafka_partition": 0, "msg_offset": o, "kafka_ts": None, "msg_key": None,
              "value": json.dumps(r)} for batch in records for o, r in batch]
    ends = [1, 2, 5, 6]
    land_batches(landing, [table[a:b] for a, b in zip([0, *ends], ends)], lambda i, row: row, TOPIC_ARROW)
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    query = jobs.start(jobs.channel_tumble_count_stream(raw), str(tmp_path / "ck"), fmt="memory", query_name="open_windows")
    query.processAllAvailable()
    query.stop()
    assert [(r.window_start_ms, r.cnt) for r in spark.table("open_windows").collect()] == [(0, 3)]
    query = jobs.start(jobs.records_outside_time(raw), str(tmp_path / "ck_outside"), fmt="memory", query_name="outside_time")
    query.processAllAvailable()
    query.stop()
    assert sorted(r.ts for r in spark.table("outside_time").collect()) == [-2 ** 63, 2 ** 63 - 1]
