"""Looking after the landed start-up topic: an audit of its offsets and an archive by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.startup_log import STARTUP_LOG_FIELDS
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, with_neighbours
from ..session import job_folder
from ..sources.tables import read_if_written
from .startup import RECORD_COLUMNS, decoded_records, startup_raw

PARTITION = ["topic", "kafka_partition"]


def audit(raw: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Findings about the offsets of topic records: ``missing`` ranges, offsets ``redelivered``, and runs of records that a producer
    sent again (``retry``: same key and value). ``cnt`` is the number of missing offsets or of surplus rows.

    Offsets are compared in buckets, so a partition with most of the records is worked on by many tasks. Keys and
    values are compared by SHA-256.
    """
    offset = F.col("msg_offset")
    key = F.concat(F.coalesce(F.octet_length("msg_key").cast("string"), F.lit("none")), F.lit(":"), F.coalesce("msg_key", F.lit("")))
    bucket = floor_bucket(offset, bucket_width(raw, offset, rows_per_bucket))
    # Copies of a record have its content too, so they are counted by hash aggregation on all of it.
    records = (raw.select(*PARTITION, "msg_offset", F.unhex(F.sha2(F.concat(key, F.col("value")), 256)).alias("content"))
               .groupBy(*PARTITION, "msg_offset", "content").agg(F.count(F.lit(1)).alias("copies")))
    # With all columns asked for, the search for neighbours needs one shuffle of the records instead of two.
    placed = with_neighbours(records, PARTITION, ["msg_offset"], bucket, ["msg_offset", "content", "copies"])

    def mark(kind: str, at: Column, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.alias("msg_offset"), number.cast("long").alias("number"))

    # One pass over the records marks all that is worth reporting: findings, and the first and last record of each run.
    gap = offset - F.col("before.msg_offset") - 1
    same = lambda side: F.coalesce(F.col(f"{side}.content") == F.col("content"), F.lit(False))
    marks = placed.select(*PARTITION, F.inline(F.array_compact(F.array(
        F.when(gap > 0, mark("missing", F.col("before.msg_offset") + 1, gap)),
        F.when(F.col("copies") > 1, mark("redelivered", offset, F.col("copies") - 1)),
        F.when(same("before") != same("after"), mark("retry", offset, F.col("position")))))))

    # First and last records of runs take turns, so every other mark of a run begins one and the mark after it ends it.
    found = with_neighbours(marks, [*PARTITION, "kind"], ["msg_offset", "number"], bucket, ["msg_offset", "number"])
    kind, number = F.col("kind"), F.col("number")
    last = F.when(kind == "missing", offset + number - 1).when(kind == "redelivered", offset).otherwise(F.col("after.msg_offset"))
    cnt = F.when(kind == "retry", F.col("after.number") - number).otherwise(number)
    return found.where((kind != "retry") | (F.col("position") % 2 == 1)).select(
        *PARTITION, "kind", offset.alias("first_offset"), last.alias("last_offset"), cnt.alias("cnt"))


def landed_topic_audit(spark: SparkSession, folder: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """What is missing, repeated or sent again in the landed topic, to know before its counts are trusted."""
    return audit(startup_raw(spark, folder), rows_per_bucket)


ARCHIVE_SCHEMA = ("day string, kafka_partition int, msg_offset long, "
                  + ", ".join(f"{name} {'long' if name == 'ts' else 'string'}" for name in STARTUP_LOG_FIELDS) + ", day_folder string")
DAY_MS, CLIENT_OFFSET_MS = 86_400_000, 8 * 3_600_000


def client_day() -> Column:
    """``logDate`` as sent. Without one, the day in the clients' time (UTC+8) of ``ts``, or of the arrival if that is earlier or ``ts`` is not set."""
    arrival = F.unix_millis("kafka_ts")
    moment = F.when(F.col("ts") > 0, F.least("ts", arrival)).otherwise(arrival)
    number = F.floor((moment + CLIENT_OFFSET_MS) / DAY_MS).cast("int")
    return F.when(F.col("logDate") != "", F.col("logDate")).otherwise(F.date_add(F.lit("1970-01-01").cast("date"), number).cast("string"))


def day_folder(day: Column) -> Column:
    """The folder of a day: its date, or for any other text a digest, since a text may be too long for a folder's name."""
    return F.when(day.rlike(r"\A[0-9]{4}-[01][0-9]-[0-3][0-9]\z"), day).otherwise(F.concat(F.lit("text-"), F.sha2(day, 256)))


def archive_startups(raw: DataFrame, path: str) -> None:
    """Adds the decoded topic records that are not there yet to the archive in ``path``, which is divided by day.

    Late records join their own day, and days without new records stay untouched. A run that was broken off can be
    repeated: what it had written is found by partition and offset. One run at a time may write.
    """
    identity = ["day_folder", "kafka_partition", "msg_offset"]
    dated = decoded_records(raw, extra=["kafka_ts"]).select(client_day().alias("day"), *RECORD_COLUMNS)
    dated = dated.withColumn("day_folder", day_folder(F.col("day"))).persist()
    try:
        dates = [row.day_folder for row in dated.select("day_folder").where("day_folder NOT LIKE 'text-%'").distinct().collect()]
        there = read_if_written(raw.sparkSession, path, ARCHIVE_SCHEMA).where(F.col("day_folder").isin(dates) | F.col("day_folder").startswith("text-"))
        fresh = dated.join(there.select(*identity), identity, "left_anti")
        fresh.hint("rebalance", "day_folder").write.mode("append").partitionBy("day_folder").parquet(path)
    finally:
        dated.unpersist()


def read_archive(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The archived records, or those of one day, which opens that day's files only."""
    records = read_if_written(spark, path, ARCHIVE_SCHEMA)
    if day is not None:
        records = records.where((F.col("day_folder") == day_folder(F.lit(day))) & (F.col("day") == day))
    return records.drop("day_folder")


def startup_daily_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the start-up topic by day and reads the archive back."""
    work = job_folder(spark, "daily-archive")
    archive_startups(startup_raw(spark, folder), work)
    return read_archive(spark, work)
