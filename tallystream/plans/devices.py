"""Device jobs on the start-up log: daily active devices, newest start-ups and retention.

A device is its ``mid`` and a day its ``logDate``, both exactly as sent; records without them
belong to no device or day. Each job reduces records by an order-based minimum or maximum, which a
repeated delivery cannot change, so none of them removes copies first. Spark combines a device's
records inside each task before the shuffle: a device that sends a third of them is no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.startup_log import STARTUP_LOG_FIELDS, decode_startup_log
from ..sources.topic import RECORD_ID
from .startup import ARRIVAL_ORDER, startup_raw

FIRST_STARTUP_COLUMNS = ["logDate", "mid", "kafka_partition", "msg_offset", "uid", "area", "os", "ch", "vs",
                         "logHour", "ts"]
LATEST_STARTUP_COLUMNS = ["mid", "kafka_partition", "msg_offset", *STARTUP_LOG_FIELDS[1:]]


def deliveries(raw: DataFrame, fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Decoded records of known devices, repeated deliveries included."""
    keep = [*RECORD_ID, "kafka_ts"]
    decoded = decode_startup_log(raw.select(*keep, "value"), keep=keep, fields=fields)
    return decoded.where(F.col("decoded") & F.col("mid").isNotNull()).drop("decoded")


def first_startups(records: DataFrame) -> DataFrame:
    """Each device's first record of each day, in arrival order."""
    rest = F.struct(*FIRST_STARTUP_COLUMNS[2:])
    first = (records.where(F.col("logDate").isNotNull()).groupBy("logDate", "mid")
             .agg(F.min_by(rest, F.struct(*ARRIVAL_ORDER)).alias("first")))
    return first.select("logDate", "mid", "first.*")


def latest_startups(records: DataFrame) -> DataFrame:
    """Each device's record with the largest event time, of equal ones the last to arrive."""
    rest = F.struct(*LATEST_STARTUP_COLUMNS[1:])
    latest = records.groupBy("mid").agg(F.max_by(rest, F.struct("ts", *ARRIVAL_ORDER)).alias("latest"))
    return latest.select("mid", "latest.*")


def daily_first_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices: each device's first start-up record of each day."""
    return first_startups(deliveries(startup_raw(spark, folder)))


def device_latest_startup(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest start-up record; a late record never replaces a newer one."""
    return latest_startups(deliveries(startup_raw(spark, folder)))


def channel_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first day and channel, how many of the devices gained then start the app on each later day.

    A device's channel is that of its first record on its first day. The window sees one row per
    device and day, the last one a row per cohort and day.
    """
    days = (deliveries(startup_raw(spark, folder), fields=["mid", "ch", "logDate"])
            .where(F.col("logDate").isNotNull()).groupBy("mid", "logDate")
            .agg(F.min_by(F.struct("ch"), F.struct(*ARRIVAL_ORDER)).alias("first")))
    gained = F.first(F.struct("logDate", "first.ch")).over(Window.partitionBy("mid").orderBy("logDate"))
    active = (days.select("logDate", gained.alias("gained"))
              .groupBy(F.col("gained.logDate").alias("first_day"), F.col("gained.ch").alias("ch"),
                       F.col("logDate").alias("active_day"))
              .agg(F.count(F.lit(1)).alias("devices")))
    on_first_day = F.when(F.col("active_day") == F.col("first_day"), F.col("devices"))
    return active.withColumn("cohort_devices", F.max(on_first_day).over(Window.partitionBy("first_day", "ch")))
