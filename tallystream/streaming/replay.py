"""Replays of landed tables as streams, in arrival order and in steps.

Each step lands the next stretch of arrival time and runs the live job over it until nothing is
left. The next step restarts the job from its checkpoint, so a replay of any length can be broken
off and taken up again, and its results equal those of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.live_sessions import live_sessions
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET
from ..operators.windows import window_end
from ..plans.keyed import keyed_lines, keyed_session_sum
from ..plans.startup import startup_raw
from ..plans.words import text_lines
from ..session import job_folder
from ..sinks.files import write_batch_partition
from ..sinks.topic import land_once
from ..sources.lines import KEYED_LINE_SCHEMA, TEXT_LINE_SCHEMA, stream_landed_rows
from ..sources.tables import read_if_written
from ..sources.topic import LANDED_SCHEMA
from .corrections import REVISIONS_SCHEMA, open_windows, window_revisions
from .jobs import decoded_keyed_stream, start
from .running import channel_count_windows, word_counts


def stretches(rows: DataFrame, order: str, steps: int) -> Iterator[DataFrame]:
    """``rows`` cut into ``steps`` consecutive stretches of ``order``, a time or a number, of about equal row counts."""
    timed = isinstance(rows.schema[order].dataType, T.TimestampType)
    marks = [i / steps for i in range(1, steps)]
    number = F.unix_micros(order) if timed else F.col(order)
    cuts = rows.agg(F.percentile_approx(number, marks).alias("cuts")).first()["cuts"] or []
    edges = [None, *sorted(set(cuts)), None]
    edge = lambda cut: F.timestamp_micros(F.lit(cut)) if timed else F.lit(cut)
    for low, high in zip(edges, edges[1:]):
        after = F.lit(True) if low is None else F.col(order) > edge(low)
        until = F.lit(True) if high is None else F.col(order) <= edge(high)
        yield rows.where(after & until)


def replay(pieces: Iterator[DataFrame], land: Callable[[DataFrame], None], stream: Callable[[], DataFrame],
           writer: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Lands each piece, then runs the job from its checkpoint until it has read everything."""
    for piece in pieces:
        land(piece)
        start(stream(), checkpoint, trigger={"availableNow": True}, foreach_batch=writer).awaitTermination()


def channel_count_window_replay(spark: SparkSession, folder: str, size: int = 10, slide: int = 2, steps: int = 2,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The live count window over a replay of the topic: at every ``slide``-th record of a channel,
    the count of its last ``size`` records. Landing drops repeated deliveries, also across steps."""
    work = job_folder(spark, "count-window-replay")

    writer = channel_count_windows(f"{work}/windows", f"{work}/totals", size, slide, rows_per_bucket)
    replay(stretches(startup_raw(spark, folder), "kafka_ts", steps),
           lambda piece: land_once(spark, piece, f"{work}/landed"),
           lambda: stream_landed_rows(spark, f"{work}/landed", LANDED_SCHEMA), writer, f"{work}/checkpoint")
    return read_if_written(spark, f"{work}/windows", "ch string, ordinal long, total long").drop("batch_id")


def channel_window_corrections(spark: SparkSession, folder: str, size_ms: int = 10_000, steps: int = 2,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Live counts per channel and 10-second event-time window over a replay of the topic: the first count of each window
    once it closes, then a correction for every late record. The end of the input closes the windows left open."""
    work = job_folder(spark, "window-corrections")
    replay(stretches(startup_raw(spark, folder), "kafka_ts", steps),
           lambda piece: land_once(spark, piece, f"{work}/landed"),
           lambda: stream_landed_rows(spark, f"{work}/landed", LANDED_SCHEMA),
           window_revisions(f"{work}/windows", size_ms, rows_per_bucket), f"{work}/checkpoint")
    return read_if_written(spark, f"{work}/windows/revisions", REVISIONS_SCHEMA).drop("batch_id").union(open_windows(spark, f"{work}/windows"))


def running_word_count_replay(spark: SparkSession, folder: str, steps: int = 2,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The live word count over a replay of the landed lines: at every token, its word's running total."""
    work = job_folder(spark, "word-count-replay")

    writer = word_counts(f"{work}/counts", f"{work}/totals", rows_per_bucket)
    replay(stretches(text_lines(spark, folder), "landed_at", steps),
           lambda piece: piece.write.mode("append").parquet(f"{work}/landed"),
           lambda: stream_landed_rows(spark, f"{work}/landed", TEXT_LINE_SCHEMA), writer, f"{work}/checkpoint")
    columns = "file_path string, line_no int, token_pos int, word string, running_cnt long"
    return read_if_written(spark, f"{work}/counts", columns).drop("batch_id")


SESSION_SCHEMA = "key string, lo long, hi long, first_ts long, cnt long, still_open boolean, batch_id long"


def session_writer(path: str, gap_ms: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of the sessions of valid lines. Rows that are not ``still_open`` are final and written
    once; batch N continues the open ones of batch N-1, so a repeated batch replaces its own output only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id > 0:
            before = read_if_written(batch.sparkSession, path, SESSION_SCHEMA).where(
                (F.col("batch_id") == batch_id - 1) & F.col("still_open")).drop("still_open", "batch_id")
        write_batch_partition(live_sessions(batch, gap_ms, before, rows_per_bucket), path, batch_id)
    return write


def keyed_session_sum_live(spark: SparkSession, folder: str, gap_ms: int = 5_000, steps: int = 2,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The sessions that a live run over the socket lines emits, late lines dropped (mode ``live``), next to those of
    the whole table (mode ``batch``), to see what a watermark without delay costs."""
    work = job_folder(spark, "session-replay")
    replay(stretches(keyed_lines(spark, folder), "line_id", steps),
           lambda piece: piece.write.mode("append").parquet(f"{work}/landed"),
           lambda: decoded_keyed_stream(stream_landed_rows(spark, f"{work}/landed", KEYED_LINE_SCHEMA)),
           session_writer(f"{work}/sessions", gap_ms, rows_per_bucket), f"{work}/checkpoint")
    found = read_if_written(spark, f"{work}/sessions", SESSION_SCHEMA)
    last = found.agg(F.max("batch_id")).first()[0]
    live = found.where(~F.col("still_open") | (F.col("batch_id") == F.lit(last))).select(
        F.lit("live").alias("mode"), "key", F.col("lo").alias("window_start_ms"),
        window_end(F.col("hi"), gap_ms).alias("window_end_ms"), "first_ts", "cnt")
    whole = keyed_session_sum(spark, folder, gap_ms, rows_per_bucket)
    return live.union(whole.select(F.lit("batch").alias("mode"), *live.columns[1:]))
