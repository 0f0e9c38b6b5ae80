"""``foreachBatch`` writers that give streaming jobs several or external outputs.

Micro-batches are delivered at least once, so each writer is replay-safe: batch folders are
replaced, hash fields hold totals, documents carry ids, table rows and landed records are
inserted only when their identity is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.startup_log import decode_startup_log
from ..plans.devices import FIRST_STARTUP_COLUMNS, deliveries, first_startups
from ..plans.startup import CONSUMER_GROUP, TOPIC, catch_up_counts, channel_hash_fields, decoded_records, search_documents
from ..sinks.files import write_batch_partition
from ..sinks.stores import index_documents, insert_once, write_hash_fields
from ..sinks.topic import land_once
from ..sources.tables import read_if_written
from ..sources.topic import OFFSETS_SCHEMA, RECORD_ID, current_commits, not_yet_read


def decoded_and_rejects(decoded_path: str, rejects_path: str) -> Callable[[DataFrame, int], None]:
    """Decodes each batch of topic records once and writes typed records and rejects (with
    partition, offset and raw value) to two folders, one sub-folder per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.dropDuplicates(RECORD_ID)
        dec = decode_startup_log(distinct.select(*RECORD_ID, "kafka_ts", "value"),
                                 keep=[*RECORD_ID, "kafka_ts", "value"]).persist()
        try:
            write_batch_partition(dec.where("decoded").drop("decoded", "value", "topic", "kafka_ts"),
                                  decoded_path, batch_id)
            write_batch_partition(dec.where("NOT decoded").select("kafka_partition", "msg_offset", "value"),
                                  rejects_path, batch_id)
        finally:
            dec.unpersist()
    return write


def keyed_lines_and_rejects(decoded_path: str, rejects_path: str) -> Callable[[DataFrame, int], None]:
    """Decodes each batch of socket lines once and writes valid rows (line_id, key, ts, n) and
    rejects (line_id and the raw value) to two folders, one sub-folder per batch."""
    from ..functions.keyed_line import decode_keyed_lines

    def write(batch: DataFrame, batch_id: int) -> None:
        dec = decode_keyed_lines(batch.select("line_id", "value"), keep=["line_id", "value"]).persist()
        try:
            write_batch_partition(dec.where("valid").select("line_id", "key", "ts", "n"), decoded_path, batch_id)
            write_batch_partition(dec.where("NOT valid").select("line_id", "value"), rejects_path, batch_id)
        finally:
            dec.unpersist()
    return write


def table_and_tap(table_path: str, tap_path: str, label: str | None,
                  cols: list[str]) -> Callable[[DataFrame, int], None]:
    """Writes each batch of results to a table and its printed ``label> (c1,...)`` lines to a
    text folder, both one sub-folder per batch, so a replayed batch replaces its own output."""
    from ..sinks.files import tap

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            write_batch_partition(kept, table_path, batch_id)
            write_batch_partition(tap(kept, label, cols).withColumnRenamed("line", "value"),
                                  tap_path, batch_id, fmt="text")
        finally:
            kept.unpersist()
    return write


def hash_store(client_factory: Callable, hash_name: str = "channel_sum") -> Callable[[DataFrame, int], None]:
    """For an update-mode per-channel count stream (ch, cnt): set the changed fields of the
    hash; null channels are left out."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ch").isNotNull()).select(
            F.lit(hash_name).alias("hash"), F.col("ch").alias("field"), F.col("cnt").cast("string").alias("value"))
        write_hash_fields(rows, client_factory)
    return write


def search_index(poster_factory: Callable, index: str = "app_startup",
                 bulk_actions: int = 10) -> Callable[[DataFrame, int], None]:
    """Indexes the JSON-object messages of each batch of topic records by record id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        index_documents(search_documents(batch, index), poster_factory, bulk_actions)
    return write


def relational_table(url: str, table: str, properties: dict, batch_size: int = 1000) -> Callable[[DataFrame, int], None]:
    """Inserts the data columns mid, uid, ch, area and ts of each batch of decoded records, in that order, once for
    each (kafka_partition, msg_offset), however often a batch is repeated."""
    def write(batch: DataFrame, batch_id: int) -> None:
        insert_once(batch, url, table, properties, ["kafka_partition", "msg_offset"], ["mid", "uid", "ch", "area", "ts"], batch_size)
    return write


def decoded(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Lets a writer of decoded records take topic records: it gets the distinct ones that decode."""
    return lambda batch, batch_id: write(decoded_records(batch), batch_id)


def channel_hash(client_factory: Callable, hash_name: str = "channel_sum") -> Callable[[DataFrame, int], None]:
    """Sets the hash to the channel totals of the topic records that it is given; use it for whole topics."""
    return lambda records, run: write_hash_fields(channel_hash_fields(records, hash_name), client_factory)


def commit_offsets(spark: SparkSession, offsets_path: str, group_id: str,
                   inner: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Runs ``inner`` on each batch of topic records, then appends the group's commits to an
    offsets history table (group_id, topic, kafka_partition, committed_offset, committed_at,
    metadata): per partition, one past the largest offset of the batch, or the current commit if
    that is higher. So neither a replayed batch nor an old copy moves the group back."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if inner is not None:
            inner(batch, batch_id)
        commits = (batch.groupBy("topic", "kafka_partition")
                   .agg((F.max("msg_offset") + 1).alias("reached"))
                   .join(_commits_so_far(batch.sparkSession, offsets_path, group_id),
                         ["topic", "kafka_partition"], "left")
                   .select(F.lit(group_id).alias("group_id"), "topic", "kafka_partition",
                           F.greatest("reached", "committed_offset").alias("committed_offset"),
                           F.current_timestamp().alias("committed_at"),
                           F.lit(f"batch {batch_id}").alias("metadata")))
        commits.write.mode("append").parquet(offsets_path)
    return write


def _commits_so_far(spark: SparkSession, offsets_path: str, group_id: str) -> DataFrame:
    """The group's current commits, none where no history has been written yet."""
    history = read_if_written(spark, offsets_path, OFFSETS_SCHEMA)
    return current_commits(history, group_id).drop("group_id")


def catch_up(raw: DataFrame, offsets: DataFrame, offsets_path: str, stores: list[Callable[[DataFrame, int], None]],
             group_id: str = CONSUMER_GROUP, topic: str = TOPIC,
             totals: Sequence[Callable[[DataFrame, int], None]] = ()) -> DataFrame:
    """Takes every record the group still has to read into all ``stores`` (batch writers of this module that
    take topic records), then appends the group's new commits to the history at ``offsets_path``. Stores that hold
    totals, such as :func:`channel_hash`, are named in ``totals``: they get all records of the topic up to the new commits.

    What to read is settled first, one row per partition, so records arriving meanwhile wait for the
    next run. A run broken off before its commit starts at the same offsets when repeated. Its batch
    number stands for these, so the repeat replaces what the first attempt wrote. Returns the counts.
    """
    spark = raw.sparkSession
    counts = catch_up_counts(raw, offsets, group_id, topic)
    rows = counts.collect()
    settled = spark.createDataFrame(rows, counts.schema)
    ends = F.broadcast(settled.select("kafka_partition", "next_offset"))
    pending = (not_yet_read(raw, offsets, group_id, topic).join(ends, "kafka_partition")
               .where(F.col("msg_offset") < F.col("next_offset")).drop("next_offset"))
    starts = sorted((row["kafka_partition"], row["start_offset"]) for row in rows)
    run = int(hashlib.sha256(repr((group_id, topic, starts)).encode()).hexdigest()[:15], 16)
    for store in stores:
        store(pending, run)
    for store in totals:
        store(raw.where(F.col("topic") == topic).join(ends, "kafka_partition").where(F.col("msg_offset") < F.col("next_offset")).drop("next_offset"), run)
    (settled.select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "kafka_partition",
                    F.col("next_offset").alias("committed_offset"), F.current_timestamp().alias("committed_at"),
                    F.lit("catch-up").alias("metadata"))
     .write.mode("append").parquet(offsets_path))
    return settled


def daily_first_log(path: str) -> Callable[[DataFrame, int], None]:
    """Appends each device's first start-up record of each day to the log at ``path``, once, from
    batches of topic records. Devices already in the log are looked up from the batch's first day on."""
    def write(batch: DataFrame, batch_id: int) -> None:
        first = first_startups(deliveries(batch)).persist()
        try:
            fresh = first
            since = first.agg(F.min("logDate")).first()[0]
            if batch_id > 0 and since is not None:
                logged = (batch.sparkSession.read.schema(first.schema.add("batch_id", "long")).parquet(path)
                          .where((F.col("batch_id") < batch_id) & (F.col("logDate") >= since)))
                fresh = first.join(logged.select("logDate", "mid"), ["logDate", "mid"], "left_anti")
            write_batch_partition(fresh.select(*FIRST_STARTUP_COLUMNS), path, batch_id)
        finally:
            first.unpersist()
    return write


def landing_table(spark: SparkSession, table_path: str) -> Callable[[DataFrame, int], None]:
    """Lands each batch of topic records, skipping identities already landed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        land_once(spark, batch, table_path)
    return write
