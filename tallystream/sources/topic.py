"""The start-up message topic: landing, replay positions and consumer lag.

A landed topic table has one row per delivered record: ``topic, kafka_partition,
msg_offset, kafka_ts, msg_key, value``. A record's identity is (topic, kafka_partition,
msg_offset); rows repeating an identity are whole-row copies from repeated delivery.
Producer retries (equal values at different offsets) are distinct records.

Consumer groups' committed offsets form a history table ``group_id, topic, kafka_partition,
committed_offset, committed_at, metadata``. A group's current position in a partition is its
latest commit (ties go to the larger offset); the offset is the next one to read.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "kafka_partition", "msg_offset"]

MAX_OFFSETS_PER_TRIGGER = 5_000_000
MAX_FILES_PER_TRIGGER = 64

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity. Rows sharing an identity are whole-row copies, so this is
    a ``distinct`` over the given columns: a hash aggregate on grouping keys, with copies
    already dropped inside each task before the shuffle."""
    return df.distinct()


def land_records(raw: DataFrame) -> DataFrame:
    """One row per record identity, values byte for byte (nothing is parsed)."""
    return distinct_records(raw.select(
        "topic", "kafka_partition", "msg_offset", "kafka_ts", "msg_key", "value"))


def current_commits(offsets: DataFrame, group_id: str | None = None,
                    topic: str | None = None) -> DataFrame:
    """Current committed offset per (group_id, topic, kafka_partition).

    The result has one row per group and partition that committed, so its size is bounded by
    groups x topic partitions, whatever the length of the history.
    """
    if group_id is not None:
        offsets = offsets.where(F.col("group_id") == group_id)
    if topic is not None:
        offsets = offsets.where(F.col("topic") == topic)
    return (offsets.groupBy("group_id", "topic", "kafka_partition")
            .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
                 .alias("committed_offset")))


def not_yet_read(records: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The rows of ``topic`` at or after the group's current offset in each partition it committed.
    Partitions without a commit give nothing (the group starts at the log end).

    The current commits, one per topic partition, are read first and become literal predicates, so
    that the scan skips the row groups the group has read already.
    """
    commits = current_commits(offsets, group_id, topic).collect()
    pending = [(F.col("kafka_partition") == c["kafka_partition"]) & (F.col("msg_offset") >= c["committed_offset"])
               for c in commits]
    return records.where((F.col("topic") == topic) & reduce(or_, pending, F.lit(False)))


def pending_records(raw: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The distinct records that the group still has to read."""
    pending = not_yet_read(raw, offsets, group_id, topic)
    return distinct_records(pending.select("kafka_partition", "msg_offset", "kafka_ts", "value"))


def consumer_lag(raw: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Per group and committed partition: committed offset, log end offset (1 + largest
    offset seen) and lag. Both inputs are reduced to one row per partition before the join."""
    commits = current_commits(offsets, None, topic)
    log_end = (raw.where(F.col("topic") == topic).groupBy("kafka_partition")
               .agg((F.max("msg_offset") + 1).alias("log_end_offset")))
    joined = commits.join(log_end, on="kafka_partition", how="left")
    return joined.select("group_id", "kafka_partition", "committed_offset", "log_end_offset",
                         (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"))


def starting_offsets_json(spark: SparkSession, offsets: DataFrame, group_id: str, topic: str,
                          partitions: Iterable[int] = ()) -> str:
    """Kafka ``startingOffsets`` JSON that resumes ``group_id`` at its current commits.

    Kafka wants every partition of the topic named, so pass them all as ``partitions``: those
    without a commit start at the log end (-1).

    Collects the current-commit table, which has one row per topic partition.
    """
    import json
    rows = current_commits(offsets, group_id, topic).select("kafka_partition", "committed_offset").collect()
    starts = {str(p): -1 for p in partitions}
    return json.dumps({topic: starts | {str(r["kafka_partition"]): int(r["committed_offset"]) for r in rows}})


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", ending_offsets: str = "latest",
               options: dict | None = None) -> DataFrame:
    """A bounded read of the topic (batch) in the landed schema; needs the Kafka connector."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        "topic", F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def pending_stream(raw_stream: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """A topic stream resumed at a consumer group's current commits: records at or after the
    committed offset of each partition the group committed (a stream-static join with the
    commit table, which has one row per topic partition and is broadcast)."""
    commits = current_commits(offsets, group_id, topic).select("kafka_partition", "committed_offset")
    return (raw_stream.where(F.col("topic") == topic)
            .join(F.broadcast(commits), on="kafka_partition", how="inner")
            .where(F.col("msg_offset") >= F.col("committed_offset"))
            .drop("committed_offset"))


def read_topic_stream(spark: SparkSession, topic: str, bootstrap_servers: str | None = None,
                      landing_path: str | None = None, starting_offsets: str = "earliest",
                      max_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """The topic as a streaming DataFrame in the landed schema, at most ``max_per_trigger`` records (from Kafka)
    or files a micro-batch, so that a backlog is worked off in bounded steps.

    With ``bootstrap_servers`` it reads Kafka (needs the Kafka connector on the classpath);
    otherwise it reads Parquet files of landed records arriving in ``landing_path``.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger or MAX_OFFSETS_PER_TRIGGER)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
            "topic", F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
    if not landing_path:
        raise ValueError("give bootstrap_servers or landing_path")
    reader = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", max_per_trigger or MAX_FILES_PER_TRIGGER))
    return reader.parquet(landing_path).where(F.col("topic") == topic)
