"""Streams equal batch: topic records replayed file by file, with a restart from the
checkpoint in the middle, give the batch jobs' rows."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from frames import diff_rows, spark_rows
from tallystream.plans import startup, words
from tallystream.sources.lines import TEXT_LINE_SCHEMA, stream_landed_rows
from tallystream.sources.tables import read_if_written
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming import jobs


def land_in_pieces(table_path, folder, pieces, sort_by, ident=None, redeliver=False):
    """Write the table as ``pieces`` Parquet files in ``sort_by`` order, with increasing
    modification times. With ``ident``, repeated copies of a record are left out or, with
    ``redeliver``, go into one more file at the end."""
    frame = pq.read_table(table_path).to_pandas().sort_values(sort_by, kind="stable")
    late = frame.iloc[:0]
    if ident:
        repeated = frame.duplicated(subset=ident, keep="first")
        frame, late = frame[~repeated], frame[repeated]
    os.makedirs(folder, exist_ok=True)
    step = -(-len(frame) // pieces)
    chunks = [frame.iloc[i * step:(i + 1) * step] for i in range(pieces)]
    if redeliver and len(late):
        chunks.append(late)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def run_in_two_stops(spark, make_query, staged, checkpoint, out):
    """Process the first half of the files, stop, land the rest, restart from the checkpoint.
    Returns what the file sink holds at the end."""
    half = len(staged) // 2
    held = os.path.join(os.path.dirname(os.path.dirname(staged[0])), "held")
    os.makedirs(held, exist_ok=True)
    for path in staged[half:]:
        os.rename(path, os.path.join(held, os.path.basename(path)))
    for _ in range(2):
        query = make_query(checkpoint, out)
        query.processAllAvailable()
        query.stop()
        for path in staged[half:]:
            parked = os.path.join(held, os.path.basename(path))
            if os.path.exists(parked):
                os.rename(parked, path)
    return spark.read.parquet(out)


@pytest.fixture
def topic_landing(data_root, tmp_path):
    landing = str(tmp_path / "landing")
    staged = land_in_pieces(os.path.join(data_root, "odd", "startup_raw.parquet"), landing, 6,
                            sort_by=["kafka_ts", "kafka_partition", "msg_offset"],
                            ident=["topic", "kafka_partition", "msg_offset"])
    return landing, staged


@pytest.fixture
def redelivered_landing(data_root, tmp_path):
    landing = str(tmp_path / "redelivered")
    return landing, land_in_pieces(os.path.join(data_root, "odd", "startup_raw.parquet"), landing, 6,
                                   sort_by=["kafka_ts", "kafka_partition", "msg_offset"],
                                   ident=["topic", "kafka_partition", "msg_offset"], redeliver=True)


def test_count_window_and_running_count_streams_equal_batch(spark, data_root, topic_landing, tmp_path):
    landing, staged = topic_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    stream = jobs.channel_running_count_stream(raw)

    def make(checkpoint, out):
        return jobs.start(stream, checkpoint, mode="append", fmt="parquet", path=out)

    got = run_in_two_stops(spark, make, staged, str(tmp_path / "ck1"), str(tmp_path / "out1"))
    want = startup.channel_running_count(spark, os.path.join(data_root, "odd"))
    problem = diff_rows(spark_rows(got), spark_rows(want))
    assert not problem, problem


def test_count_window_stream_equals_batch(spark, data_root, topic_landing, tmp_path):
    landing, staged = topic_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=1)
    stream = jobs.channel_count_window_stream(raw)

    def make(checkpoint, out):
        return jobs.start(stream, checkpoint, mode="append", fmt="parquet", path=out)

    got = run_in_two_stops(spark, make, staged, str(tmp_path / "ck2"), str(tmp_path / "out2"))
    want = startup.channel_count_window(spark, os.path.join(data_root, "odd"))
    problem = diff_rows(spark_rows(got), spark_rows(want))
    assert not problem, problem


def test_running_word_count_stream_equals_batch(spark, data_root, tmp_path):
    landing = str(tmp_path / "lines")
    staged = land_in_pieces(os.path.join(data_root, "sf0.001", "text_lines.parquet"), landing, 4,
                            sort_by=["landed_at", "file_path", "line_no"])
    lines = stream_landed_rows(spark, landing, TEXT_LINE_SCHEMA, max_files_per_trigger=1)
    stream = jobs.running_word_count_stream(lines)

    def make(checkpoint, out):
        return jobs.start(stream, checkpoint, mode="append", fmt="parquet", path=out)

    got = run_in_two_stops(spark, make, staged, str(tmp_path / "ck3"), str(tmp_path / "out3"))
    want = words.running_word_count(spark, os.path.join(data_root, "sf0.001"))
    problem = diff_rows(spark_rows(got), spark_rows(want))
    assert not problem, problem


def test_channel_totals_stream_final_state(spark, data_root, topic_landing, tmp_path):
    landing, _ = topic_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    query = jobs.start(jobs.channel_totals_stream(raw), str(tmp_path / "ck4"), mode="complete",
                       fmt="memory", query_name="totals_stream")
    query.processAllAvailable()
    query.stop()
    want = startup.channel_totals(spark, os.path.join(data_root, "odd"))
    problem = diff_rows(spark_rows(spark.table("totals_stream")), spark_rows(want))
    assert not problem, problem


def test_changelog_and_appstore_streams_equal_batch(spark, data_root, topic_landing, tmp_path):
    landing, _ = topic_landing
    folder = os.path.join(data_root, "odd")
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    log = jobs.start(jobs.channel_count_changelog_stream(raw), str(tmp_path / "ck1"), fmt="parquet",
                     path=str(tmp_path / "log"))
    log.processAllAvailable()
    log.stop()
    problem = diff_rows(spark_rows(spark.read.parquet(str(tmp_path / "log"))),
                        spark_rows(startup.channel_count_changelog(spark, folder)))
    assert not problem, problem
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    apple = jobs.start(jobs.appstore_records_stream(raw), str(tmp_path / "ck2"), fmt="parquet",
                       path=str(tmp_path / "apple"))
    apple.processAllAvailable()
    apple.stop()
    problem = diff_rows(spark_rows(spark.read.parquet(str(tmp_path / "apple"))),
                        spark_rows(startup.appstore_records(spark, folder)))
    assert not problem, problem


def test_tap_stream_writes_labelled_lines(spark, data_root, tmp_path):
    landing = str(tmp_path / "lines")
    land_in_pieces(os.path.join(data_root, "sf0.001", "keyed_lines.parquet"), landing, 2, sort_by=["line_id"])
    from tallystream.sources.lines import KEYED_LINE_SCHEMA

    lines = stream_landed_rows(spark, landing, KEYED_LINE_SCHEMA)
    rows = jobs.decoded_keyed_stream(lines)
    query = jobs.start_tap(rows, "detail", ["key", "ts", "n"], str(tmp_path / "ck"), path=str(tmp_path / "tap"))
    query.processAllAvailable()
    query.stop()
    printed = sorted(r["value"] for r in spark.read.text(str(tmp_path / "tap")).collect())
    from tallystream.plans import keyed
    want = sorted(r["tap_line"] for r in keyed.detail_tap_lines(spark, os.path.join(data_root, "sf0.001")).collect())
    assert printed == want


def test_union_routes_stream_equals_batch(spark, data_root, topic_landing, tmp_path):
    landing, _ = topic_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=3)
    query = jobs.start(jobs.union_routes_stream(raw), str(tmp_path / "ck"), fmt="parquet",
                       path=str(tmp_path / "out"))
    query.processAllAvailable()
    query.stop()
    want = startup.union_routes_to_topic(spark, os.path.join(data_root, "odd"))
    problem = diff_rows(spark_rows(spark.read.parquet(str(tmp_path / "out"))), spark_rows(want))
    assert not problem, problem


def run_until(query, done, seconds=120):
    """Runs a query until ``done()``, then stops it. Windows close by the clock, so there is no last batch to wait for."""
    limit = time.monotonic() + seconds
    while not done():
        assert query.exception() is None and time.monotonic() < limit
        time.sleep(0.5)
    query.stop()


def test_arrival_windows_add_up_and_leave_no_state(spark, data_root, topic_landing, tmp_path):
    landing, staged = topic_landing
    held = str(tmp_path / "late.parquet")
    os.rename(staged[1], held)
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    want = startup.channel_processing_time_sliding(spark, os.path.join(data_root, "odd"))
    total, out = want.agg({"cnt": "sum"}).first()[0], str(tmp_path / "out")
    found = lambda: read_if_written(spark, out, "ch string, window_start_ms long, window_end_ms long, cnt long")
    counted = lambda: found().agg({"cnt": "sum"}).first()[0] or 0
    make = lambda: jobs.start(jobs.channel_arrival_sliding_stream(raw), str(tmp_path / "ck"), fmt="parquet", path=out, trigger={"processingTime": "1 second"})
    run_until(make(), lambda: counted() > 0)
    # A stretch of the topic that arrives long after its windows have closed, and a restart.
    os.rename(held, staged[1])
    query = make()
    empty = lambda: query.lastProgress and query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0
    run_until(query, lambda: counted() == total and empty())
    got = found().groupBy("ch", "window_start_ms", "window_end_ms").agg({"cnt": "sum"})
    problem = diff_rows(spark_rows(got), spark_rows(want))
    assert not problem, problem


def test_count_window_stream_to_table_and_printed_lines(spark, data_root, topic_landing, tmp_path):
    from tallystream.streaming import outputs

    landing, _ = topic_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    writer = outputs.table_and_tap(str(tmp_path / "table"), str(tmp_path / "printed"), "count window",
                                   ["ch", "total"])
    query = jobs.start(jobs.channel_count_window_stream(raw), str(tmp_path / "ck"), foreach_batch=writer)
    query.processAllAvailable()
    query.stop()
    table = spark.read.parquet(str(tmp_path / "table")).drop("batch_id")
    want = startup.channel_count_window(spark, os.path.join(data_root, "odd"))
    assert not diff_rows(spark_rows(table), spark_rows(want))
    printed = spark.read.text(str(tmp_path / "printed"))
    assert printed.count() == want.count()
    assert printed.where("value LIKE 'count window> (%)'").count() == want.count()


def test_session_stream_across_restart_equals_batch(spark, tmp_path):
    import random

    import pandas as pd
    from tallystream.operators.windows import session_windows
    from tallystream.sources.lines import KEYED_LINE_SCHEMA

    # In-order socket lines made up for the test (nothing late), then a far-future line.
    rng = random.Random(5)
    t, rows = 0, []
    for i in range(400):
        t += rng.choice([0, 300, 2000, 4999, 5000, 5001, 12000])
        rows.append((i + 1, rng.choice(["sensor", "sensor", "x", "y"]), t))
    sentinel_id = len(rows) + 1
    lines = [(i, None, f"{k} {ts}") for i, k, ts in rows] + [(sentinel_id, None, f"zz {10 ** 12}")]
    landing = tmp_path / "lines"
    landing.mkdir()
    frame = pd.DataFrame(lines, columns=["line_id", "received_at", "value"])
    frame["received_at"] = pd.to_datetime(frame["received_at"], utc=True)
    staged = []
    for i, chunk in enumerate([frame.iloc[j:j + 81] for j in range(0, len(frame), 81)]):
        path = str(landing / f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        staged.append(path)
    source = stream_landed_rows(spark, str(landing), KEYED_LINE_SCHEMA, max_files_per_trigger=1)
    stream = jobs.keyed_session_stream(source)

    def make(checkpoint, out):
        return jobs.start(stream, checkpoint, mode="append", fmt="parquet", path=out)

    got = run_in_two_stops(spark, make, staged, str(tmp_path / "ck"), str(tmp_path / "out")).where("key <> 'zz'")
    batch = spark.createDataFrame(rows, "line_id long, key string, ts long")
    want = session_windows(batch, ["key"], "ts", 5000, arrival="line_id", first_col="ts")
    problem = diff_rows(spark_rows(got), spark_rows(want))
    assert not problem, problem


def test_land_then_count_window_equals_batch(spark, data_root, redelivered_landing, tmp_path):
    from tallystream.sources.topic import LANDED_SCHEMA
    from tallystream.streaming import outputs

    landing, _ = redelivered_landing
    raw = read_topic_stream(spark, "app_startup", landing_path=landing, max_per_trigger=2)
    landed_path = str(tmp_path / "landed")
    land = jobs.start(raw, str(tmp_path / "ck_land"), foreach_batch=outputs.landing_table(spark, landed_path))
    land.processAllAvailable()
    land.stop()
    landed = stream_landed_rows(spark, landed_path, LANDED_SCHEMA, max_files_per_trigger=64)
    query = jobs.start(jobs.channel_count_window_stream(landed), str(tmp_path / "ck_cw"),
                       fmt="parquet", path=str(tmp_path / "out"))
    query.processAllAvailable()
    query.stop()
    want = startup.channel_count_window(spark, os.path.join(data_root, "odd"))
    problem = diff_rows(spark_rows(spark.read.parquet(str(tmp_path / "out"))), spark_rows(want))
    assert not problem, problem
