"""Streaming jobs: the same results as the batch plans, computed incrementally.

Each function takes a streaming DataFrame (see :mod:`tallystream.sources.topic` and
:mod:`tallystream.sources.lines`) and returns a streaming DataFrame; start it with
:func:`start` so every query has a checkpoint location and survives restarts.

Topic jobs count every record they are given. Read from the landed table, whose writer drops
repeated deliveries exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keyed_line import decode_keyed_lines, tap_line
from ..functions.startup_log import STARTUP_LOG_FIELDS, decode_startup_log
from ..functions.tokens import explode_tokens
from ..plans.devices import LATEST_STARTUP_COLUMNS, deliveries, latest_startups
from ..sources.topic import RECORD_ID
from .processors import clock_window_counts, running_reduce_stream
from .state import count_window_stream, running_count_stream

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "msg_offset"]


def start(df: DataFrame, checkpoint: str, mode: str = "append", fmt: str | None = None,
          path: str | None = None, trigger: dict | None = None, query_name: str | None = None,
          foreach_batch=None, options: dict | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint location (always required here)."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if fmt:
        writer = writer.format(fmt)
    return writer.start(path) if path else writer.start()


#: Year 9999, after which window bounds could overflow.
MAX_TIMESTAMP_MS = 253_402_300_799_000


def decoded_stream(raw: DataFrame, fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Decoded start-up records of a topic stream (the record ``fields`` asked for), with
    kafka_ts and the identity kept."""
    dec = decode_startup_log(raw.select(*RECORD_ID, "kafka_ts", "value"),
                             keep=[*RECORD_ID, "kafka_ts"], fields=fields)
    return dec.where(F.col("decoded")).drop("decoded")


def decoded_event_time_stream(raw: DataFrame, delay: str = "0 seconds",
                              fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Decoded start-up records with ``rowtime`` (from ``ts``) watermarked ``delay`` behind
    the largest event time. Every record of an open window counts; read from the landed table,
    which holds no copies."""
    dec = decode_startup_log(raw.select(*RECORD_ID, "kafka_ts", "value"), keep=[*RECORD_ID, "kafka_ts"],
                             fields=list(dict.fromkeys([*fields, "ts"])))
    return with_rowtime(dec.where(F.col("decoded")).drop("decoded"), "ts", delay)


def records_outside_time(raw: DataFrame) -> DataFrame:
    """Side output of the event-time jobs: the decoded records whose ``ts`` no timestamp can hold, so that
    they join no window."""
    return decoded_stream(raw).where(~F.coalesce(has_time("ts"), F.lit(False)))


def has_time(ts_ms: str) -> Column:
    """Whether a timestamp can hold these epoch milliseconds."""
    return F.col(ts_ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def with_rowtime(df: DataFrame, ts_ms: str = "ts", delay: str = "0 seconds",
                 name: str = "rowtime") -> DataFrame:
    """Event-time attribute from epoch milliseconds, with a watermark ``delay`` behind the
    largest time seen. A number beyond what a timestamp can hold gives none, so that its row joins
    no window instead of stopping the stream."""
    return df.withColumn(name, F.when(has_time(ts_ms), F.timestamp_millis(F.col(ts_ms)))).withWatermark(name, delay)


def _window_ms(window: Column) -> list[Column]:
    return [F.unix_millis(window.start).alias("window_start_ms"),
            F.unix_millis(window.end).alias("window_end_ms")]


def channel_count_window_stream(raw: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """Live count window per channel: (ch, ordinal, total) at every ``slide``-th record."""
    pairs = decoded_stream(raw, fields=["ch"]).select("ch", *ARRIVAL_ORDER)
    return count_window_stream(pairs, "ch", ARRIVAL_ORDER, size, slide)


def channel_running_count_stream(raw: DataFrame) -> DataFrame:
    """Every record with its channel's running count (kafka_partition, msg_offset, ch, cnt)."""
    pairs = decoded_stream(raw, fields=["ch"]).select("ch", *ARRIVAL_ORDER)
    counted = running_count_stream(pairs, "ch", ARRIVAL_ORDER, ["kafka_partition", "msg_offset"])
    return counted.select("kafka_partition", "msg_offset", "ch", "cnt")


def channel_totals_stream(raw: DataFrame) -> DataFrame:
    """Per-channel count of non-null channel values; run in update or complete mode."""
    return decoded_stream(raw, fields=["ch"]).groupBy("ch").agg(F.count("ch").alias("cnt"))


def channel_tumble_count_stream(raw: DataFrame, size: str = "10 seconds",
                                delay: str = "0 seconds") -> DataFrame:
    """Per channel and event-time tumbling window, the count of non-null channel values;
    each window is emitted once, when the watermark passes its end (append mode)."""
    timed = decoded_event_time_stream(raw, delay, fields=["ch", "ts"])
    out = timed.groupBy("ch", F.window("rowtime", size)).agg(F.count("ch").alias("cnt"))
    return out.select("ch", *_window_ms(F.col("window")), "cnt")


def register_startup_stream(raw: DataFrame, view: str, delay: str = "0 seconds") -> None:
    """Registers the decoded stream as the table ``view`` for SQL, with event time ``rowtime``."""
    decoded_event_time_stream(raw, delay).createOrReplaceTempView(view)


def device_latest_startup_stream(raw: DataFrame) -> DataFrame:
    """Each device's newest start-up record. In complete mode the sink holds the current table; in update mode it gets
    the devices that each batch touched. :func:`device_running_latest_stream` emits at every record."""
    return latest_startups(deliveries(raw))


def device_running_latest_stream(raw: DataFrame) -> DataFrame:
    """At every start-up record of a device, the newest of its records so far: ``at_partition`` and ``at_offset`` name the
    incoming record, the other columns are those of the kept one. A record replaces the kept one if its ``ts`` is at
    least as large."""
    records = deliveries(raw).select(*LATEST_STARTUP_COLUMNS, "kafka_ts")
    return running_reduce_stream(records, "mid", ARRIVAL_ORDER, lambda kept, record: record if record.ts >= kept.ts else kept,
                                 LATEST_STARTUP_COLUMNS, {"at_partition": "kafka_partition", "at_offset": "msg_offset"})


CHANNEL_TUMBLE_STREAM_SQL = """
SELECT ch,
       unix_millis(window.start) AS window_start_ms,
       unix_millis(window.end) AS window_end_ms,
       count(ch) AS cnt
FROM {table}
GROUP BY ch, window(rowtime, '{size}')
"""


def channel_tumble_count_stream_sql(spark: SparkSession, raw: DataFrame, view: str,
                                    size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """The tumbling count as SQL text over the decoded stream registered as ``view``; the
    watermark on ``rowtime`` carries through the view."""
    register_startup_stream(raw, view, delay)
    return spark.sql(CHANNEL_TUMBLE_STREAM_SQL.format(table=view, size=size))


def channel_arrival_sliding_stream(raw: DataFrame, size: str = "10 seconds", slide: str = "3 seconds",
                                   clock: str = "arrival", wait_ms: int = 0) -> DataFrame:
    """Records per channel in sliding windows on arrival time (``kafka_ts``), or on the processing clock with
    ``clock="processing"`` (the micro-batch time). A window is emitted ``wait_ms`` after the processing clock has passed
    its end, in rows that add up to its count; a record that comes later still makes one more row."""
    recs = decoded_stream(raw, fields=["ch"])
    if clock == "processing":
        recs = recs.withColumn("kafka_ts", F.current_timestamp())
    return clock_window_counts(recs, "ch", "kafka_ts", size, slide, ["kafka_partition", "msg_offset"], wait_ms)


def decoded_keyed_stream(lines: DataFrame) -> DataFrame:
    """Valid socket lines of a stream: line_id, key, ts, n."""
    dec = decode_keyed_lines(lines.select("line_id", "value"), keep=["line_id"])
    return dec.where(F.col("valid")).drop("valid")


def detail_tap_stream(lines: DataFrame) -> DataFrame:
    """``detail> (key,ts,1)`` for every valid line, before windowing."""
    rows = decoded_keyed_stream(lines)
    return rows.select("line_id", tap_line("detail", F.col("key"), F.col("ts"), F.col("n")).alias("tap_line"))


def keyed_session_stream(lines: DataFrame, gap: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per key, event-time sessions; each is emitted once complete (append mode)."""
    timed = with_rowtime(decoded_keyed_stream(lines), "ts", delay)
    out = timed.groupBy("key", F.session_window("rowtime", gap)).agg(
        F.min_by("ts", "line_id").alias("first_ts"), F.sum("n").cast("long").alias("cnt"))
    return out.select("key", *_window_ms(F.col("session_window")), "first_ts", "cnt")


def keyed_tumbling_stream(lines: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per key and event-time tumbling window: first-arrived time and count (append mode)."""
    timed = with_rowtime(decoded_keyed_stream(lines), "ts", delay)
    out = timed.groupBy("key", F.window("rowtime", size)).agg(
        F.min_by("ts", "line_id").alias("first_ts"), F.sum("n").cast("long").alias("cnt"))
    return out.select("key", *_window_ms(F.col("window")), "first_ts", "cnt")


def keyed_sliding_stream(lines: DataFrame, size: str = "5 seconds", slide: str = "1 second",
                         delay: str = "0 seconds") -> DataFrame:
    """Per key and event-time sliding window: first-arrived time and count (append mode)."""
    timed = with_rowtime(decoded_keyed_stream(lines), "ts", delay)
    out = timed.groupBy("key", F.window("rowtime", size, slide)).agg(
        F.min_by("ts", "line_id").alias("first_ts"), F.sum("n").cast("long").alias("cnt"))
    return out.select("key", *_window_ms(F.col("window")), "first_ts", "cnt")


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Every token occurrence with its word's running total, continued across restarts."""
    tokens = lines.select("file_path", "line_no", "landed_at", explode_tokens(F.col("value")))
    tokens = tokens.withColumn("token_pos", (F.col("token_pos") + 1).cast("int"))
    order = ["landed_at", "file_path", "line_no", "token_pos"]
    counted = running_count_stream(tokens, "word", order, ["file_path", "line_no", "token_pos"],
                                   out="running_cnt")
    return counted.select("file_path", "line_no", "token_pos", "word", "running_cnt")


def appstore_records_stream(raw: DataFrame) -> DataFrame:
    """Device, user and event time of channel appstore records; an append-only stream."""
    recs = decoded_stream(raw, fields=["mid", "uid", "ch", "ts"])
    return recs.where(F.col("ch") == "appstore").select("kafka_partition", "msg_offset", "mid", "uid", "ts")


def channel_count_changelog_stream(raw: DataFrame) -> DataFrame:
    """Retract change log of the per-channel count table, from the running-count state:
    ``(false, previous)`` then ``(true, new)`` per record; the null channel's value stays 0."""
    from ..operators.changelog import retract_log

    counted = channel_running_count_stream(raw)
    null_ch = F.col("ch").isNull()
    log = retract_log(counted, "cnt",
                      value_of=F.when(null_ch, F.lit(0)).otherwise(F.col("cnt")),
                      previous_of=F.when(null_ch, F.lit(0)).otherwise(F.col("cnt") - 1))
    return log.select("kafka_partition", "msg_offset", "is_add", "ch", "cnt")


def route_stream(raw: DataFrame, route: str) -> DataFrame:
    """Decoded records of one route (``apple`` for channel appstore, ``other`` otherwise)."""
    from ..operators.routing import select_route, split_routes

    tagged = split_routes(decoded_stream(raw), [("apple", F.col("ch") == "appstore")], "other")
    return select_route(tagged, route)


def start_tap(df: DataFrame, label: str | None, cols: list[str], checkpoint: str,
              path: str | None = None) -> StreamingQuery:
    """Print a stream's rows as ``label> (c1,c2,...)`` lines: to text files under ``path``,
    or to the console when no path is given."""
    from ..sinks.files import tap

    lines = tap(df, label, cols).withColumnRenamed("line", "value")
    if path:
        return start(lines, checkpoint, fmt="text", path=path)
    return start(lines, checkpoint, fmt="console", options={"truncate": "false"})


def union_routes_stream(raw: DataFrame) -> DataFrame:
    """The apple and other route streams merged and rendered as ``StartUpLog(...)`` text,
    ready to publish without a key (see :func:`tallystream.sinks.topic.publish_stream`)."""
    from ..functions.startup_log import render_startup_log
    from ..operators.routing import merge_routes, split_routes

    tagged = split_routes(decoded_stream(raw), [("apple", F.col("ch") == "appstore")], "other")
    rendered = {"kafka_partition": F.col("kafka_partition"), "msg_offset": F.col("msg_offset"),
                "value": render_startup_log()}
    return merge_routes(tagged, {"apple": rendered, "other": rendered})
