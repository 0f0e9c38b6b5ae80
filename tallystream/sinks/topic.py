"""Publishing to a message topic and landing a topic into a replay-safe table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.topic import RECORD_ID
from .ranges import touched_ranges


def publish(df: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Batch: each row's ``value`` text to ``topic``, without a key (needs the Kafka
    connector on the classpath)."""
    writer = (df.select(F.col("value").cast("string").alias("value")).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Streaming form of :func:`publish`. Delivery is at-least-once: a replayed micro-batch
    can publish a value again."""
    return (df.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def land_once(spark: SparkSession, records: DataFrame, table_path: str) -> None:
    """Appends topic records to a Parquet table partitioned by ``kafka_partition``, skipping
    identities already landed, so reruns and replays add nothing.

    Only stored rows that could collide are read back: literal predicates on the partition and the
    offset ranges the batch touches become partition pruning and row-group skipping, so the read is
    small however long the table's history.
    """
    fresh = records.dropDuplicates(RECORD_ID)
    try:
        existing = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        touched = [(F.col("kafka_partition") == group["kafka_partition"]) & (F.col("topic") == group["topic"])
                   & F.col("msg_offset").between(low, high)
                   for group, low, high in touched_ranges(records, ["topic", "kafka_partition"], "msg_offset")]
        landed = existing.where(reduce(or_, touched, F.lit(False))).select(*RECORD_ID)
        fresh = fresh.join(landed, RECORD_ID, "left_anti")
    fresh.write.mode("append").partitionBy("kafka_partition").parquet(table_path)
