"""What each device was like over time, and which devices belong to one person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, has_large_key, with_neighbours
from ..session import job_folder
from ..streaming.latest_rows import DEFAULT_SHARDS, LatestRows
from .devices import deliveries
from .startup import startup_raw

TRAITS = ["uid", "area", "os", "ch", "vs"]
ARRIVAL = "kafka_ts timestamp, kafka_partition int, msg_offset long"
MOMENTS_SCHEMA = f"mid string, ts long, arrival struct<{ARRIVAL}>, traits struct<uid string, area string, os string, ch string, vs string>"
HISTORY_SCHEMA = "mid string, valid_from long, valid_to long, uid string, area string, os string, ch string, vs string"


def _newest_of_each_moment(moments: DataFrame) -> DataFrame:
    """Of a device's records with equal event time, the last to arrive."""
    last = F.max_by(F.struct("arrival", "traits"), "arrival").alias("last")
    return moments.groupBy("mid", "ts").agg(last).select("mid", "ts", "last.arrival", "last.traits")


def periods(moments: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """From one row per device ``mid`` and ``ts`` with its ``traits``: the longest periods without a change. ``valid_to`` is the start of
    the device's next period, null for its last. A device with very many rows is split over buckets of time."""
    bucket = None
    if has_large_key(moments, ["mid"], rows_per_bucket):
        bucket = floor_bucket(F.col("ts"), bucket_width(moments, F.col("ts"), rows_per_bucket))
    seen = with_neighbours(moments.select("mid", "ts", "traits"), ["mid"], ["ts"], bucket, ["traits"])
    changes = seen.where(F.col("before").isNull() | ~F.col("before.traits").eqNullSafe(F.col("traits"))).select("mid", "ts", "traits")
    return with_neighbours(changes, ["mid"], ["ts"], bucket, ["ts"]).select(
        "mid", F.col("ts").alias("valid_from"), F.col("after.ts").alias("valid_to"), "traits.*")


def history_writer(path: str, shards: int = DEFAULT_SHARDS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Callable[[DataFrame, int], None]:
    """Keeps the history of all devices up to date with the topic records of each batch; :func:`read_history` reads it.

    Late records split or join the periods that they fall into. Only devices near those of the batch are worked out again;
    a repeated batch, or one with known records only, changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = deliveries(batch, fields=["mid", *TRAITS, "ts"]).where("ts > 0")
        new = records.select("mid", "ts", F.struct("kafka_ts", "kafka_partition", "msg_offset").alias("arrival"), F.struct(*TRAITS).alias("traits"))
        moments, history = (LatestRows(batch, f"{path}/{name}", batch_id, ["mid"], shards) for name in ("moments", "periods"))
        # Kept, so that the batch is read and decoded once for both its shards and its rows.
        known = newest = _newest_of_each_moment(new).persist()
        try:
            touched = moments.shards_of(newest)
            if touched & moments.versions.keys():
                known = _newest_of_each_moment(newest.union(moments.read(touched, MOMENTS_SCHEMA))).persist()
            moments.write(known, touched, all_filled=True)
            history.write(periods(known, rows_per_bucket), touched, all_filled=True)
        finally:
            known.unpersist()
            newest.unpersist()
    return write


def read_history(spark: SparkSession, path: str, last_batch: int) -> DataFrame:
    """The history as batch ``last_batch`` left it."""
    table = LatestRows(spark.createDataFrame([], HISTORY_SCHEMA), f"{path}/periods", last_batch + 1, ["mid"])
    return table.read(set(table.versions), HISTORY_SCHEMA)


def device_history(spark: SparkSession, folder: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Which user, area, system, channel and version every device had from when to when."""
    work = job_folder(spark, "device-history")
    history_writer(work, rows_per_bucket=rows_per_bucket)(startup_raw(spark, folder), 0)
    return read_history(spark, work, 0)


def persons(pairs: DataFrame, folder: str) -> DataFrame:
    """From ``mid`` and ``uid``: each device with its ``person``, the smallest device that shared users lead to, and the person's
    numbers of ``devices`` and ``users``. Devices without a name are left out; users without one link nothing.

    A user's devices are all linked to the smallest of them, so a user of a million devices makes a million links, not
    their square. Intermediate tables go to ``folder``."""
    pairs.where("mid != ''").select("mid", F.when(F.col("uid") != "", F.col("uid")).alias("uid")).distinct().write.parquet(f"{folder}/pairs")
    pairs = pairs.sparkSession.read.schema("mid string, uid string").parquet(f"{folder}/pairs")
    used = pairs.where("uid IS NOT NULL")
    users = used.groupBy("uid").agg(F.min("mid").alias("first_mid"))
    roots = smallest_reachable(used.join(users, "uid").select(F.col("mid").alias("a"), F.col("first_mid").alias("b")), folder)
    person = F.coalesce("root", "mid").alias("person")
    devices = pairs.select("mid").distinct().join(roots.withColumnRenamed("node", "mid"), "mid", "left").select("mid", person)
    owned = users.select(F.col("first_mid").alias("mid")).join(roots.withColumnRenamed("node", "mid"), "mid", "left").groupBy(person).agg(F.count(F.lit(1)).alias("users"))
    sizes = devices.groupBy("person").agg(F.count(F.lit(1)).alias("devices")).join(owned, "person", "left")
    return devices.join(sizes, "person").select("mid", "person", "devices", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def linked_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped into persons by the users they share, to count people instead of devices."""
    return persons(deliveries(startup_raw(spark, folder), fields=["mid", "uid"]), job_folder(spark, "linked-devices"))
