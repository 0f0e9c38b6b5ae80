"""Running counts of a stream whose work per micro-batch spreads over many tasks.

``applyInPandasWithState`` hands all of a key's rows in a micro-batch to one task. Here each
micro-batch is numbered by the bucketed plan of :mod:`tallystream.operators.ordered`, so a frequent
key is split, and what carries over to the next batch is one total per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import explode_tokens
from ..operators.changelog import retract_log
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, running_count
from ..plans.startup import ARRIVAL_ORDER
from ..plans.words import TOKEN_ARRIVAL_ORDER, token_bucket
from ..sinks.files import write_batch_partition
from .jobs import decoded_stream
from .latest_rows import DEFAULT_SHARDS, LatestRows

Writer = Callable[[DataFrame, int], None]


def running_counts(results_path: str, totals_path: str, key: str, order: list[str],
                   bucket_of: Callable[[DataFrame], Column], out: str = "cnt",
                   shape: Callable[[DataFrame], DataFrame] | None = None,
                   rows_of: Callable[[DataFrame], DataFrame] | None = None, shards: int = DEFAULT_SHARDS) -> Writer:
    """A ``foreachBatch`` writer: each row with its key's running count ``out`` over the whole
    stream, in ``order`` within a batch. ``rows_of`` may make the rows to count from a batch, which happens
    once, and ``shape`` may filter and rename the counted rows.

    ``bucket_of`` gives a batch's bucket column, non-decreasing along ``order``. Totals carry over in
    :class:`LatestRows`: a batch reads and rewrites those near its own keys only, and a batch repeated after
    a failure gives the same rows and replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (rows_of(batch) if rows_of else batch).persist()
        try:
            counted = running_count(rows, [key], order, bucket_of(rows), out="__in_batch")
            totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
            latest = LatestRows(batch, totals_path, batch_id, [key], shards)
            touched = latest.shards_of(rows)
            before = latest.read(touched, totals.schema)
            counted = counted.join(before.withColumnRenamed(key, "__key"), F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")
            running = (F.coalesce("total", F.lit(0)) + F.col("__in_batch")).cast("long")
            result = counted.withColumn(out, running).drop("total", "__in_batch")
            write_batch_partition(shape(result) if shape else result, results_path, batch_id)
            latest.write(totals.union(before).groupBy(key).agg(F.sum("total").alias("total")), touched, all_filled=True)
        finally:
            rows.unpersist()
    return write


def channel_counts(results_path: str, totals_path: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   shape: Callable[[DataFrame], DataFrame] | None = None, shards: int = DEFAULT_SHARDS) -> Writer:
    """Writes each start-up record of a topic stream with its channel's running count ``cnt``. A channel that sends a large
    share of a batch is split over tasks."""
    def bucket_of(rows: DataFrame) -> Column:
        arrival_ms = F.unix_millis("kafka_ts")
        return floor_bucket(arrival_ms, bucket_width(rows, arrival_ms, rows_per_bucket))

    plain = lambda counted: counted.select("kafka_partition", "msg_offset", "ch", "cnt")
    return running_counts(results_path, totals_path, "ch", ARRIVAL_ORDER, bucket_of, "cnt", shape or plain,
                          lambda batch: decoded_stream(batch, fields=["ch"]), shards)


def channel_count_windows(results_path: str, totals_path: str, size: int = 10, slide: int = 2,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Writer:
    """At every ``slide``-th record of a channel, the count of its last ``size`` records: ``ch``, ``ordinal``, ``total``."""
    def fired(counted: DataFrame) -> DataFrame:
        return (counted.where(F.col("cnt") % slide == 0)
                .select("ch", F.col("cnt").alias("ordinal"), F.least("cnt", F.lit(size).cast("long")).alias("total")))
    return channel_counts(results_path, totals_path, rows_per_bucket, fired)


def channel_changes(results_path: str, totals_path: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Writer:
    """The retract change log of the count of non-null channel values: ``(false, previous)`` and ``(true, new)`` at every
    record. Its rows with ``is_add`` are the successive counts."""
    def changes(counted: DataFrame) -> DataFrame:
        value = lambda n: F.when(F.col("ch").isNull(), F.lit(0)).otherwise(n)
        rows = counted.select("kafka_partition", "msg_offset", "ch", "cnt")
        log = retract_log(rows.withColumnRenamed("cnt", "position"), "position", value(F.col("position")), value(F.col("position") - 1))
        return log.select("kafka_partition", "msg_offset", "is_add", "ch", "cnt")
    return channel_counts(results_path, totals_path, rows_per_bucket, changes)


def word_counts(results_path: str, totals_path: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, shards: int = DEFAULT_SHARDS) -> Writer:
    """Writes every token of a stream of text lines with its word's running count, however frequent the word."""
    def tokens(lines: DataFrame) -> DataFrame:
        split = lines.select("file_path", "line_no", "landed_at", explode_tokens(F.col("value")))
        return split.withColumn("token_pos", (F.col("token_pos") + 1).cast("int"))

    line_size = 2 * F.col("token_pos") - 1  # adds up to n * n over the n tokens of a line
    return running_counts(results_path, totals_path, "word", TOKEN_ARRIVAL_ORDER,
                          lambda rows: token_bucket(rows, F.lit(1), line_size, rows_per_bucket), "running_cnt",
                          lambda counted: counted.drop("landed_at"), tokens, shards)
