"""Live window counts that are published once their window closes and corrected as late records arrive.

The clock that closes windows is the largest event time seen, but no record moves it beyond its own arrival: one
record dated a day ahead closes nothing early. Records that come after their window has closed are not
dropped; each makes one more revision of the count, which withdraws the one before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, running_count, running_max_global
from ..operators.windows import window_end_of, window_start
from ..plans.startup import ARRIVAL_ORDER
from ..sinks.files import write_batch_partition
from ..sources.tables import read_if_written
from .jobs import decoded_stream

COUNTS_SCHEMA = "ch string, window_start_ms long, window_end_ms long, on_time long, late long, batch_id long"
REVISIONS_SCHEMA = "ch string, window_start_ms long, window_end_ms long, revision long, is_add boolean, cnt long"
GROUP = ["ch", "window_start_ms", "window_end_ms"]


def window_revisions(path: str, size_ms: int = 10_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for a topic stream. ``<path>/revisions`` gets the change log of the counts per channel and
    tumbling window: ``(true, count)`` as revision 1 when the clock closes the window, then ``(false, previous)`` and
    ``(true, new)`` for each late record.

    What is carried on are the counts that each batch adds to its windows, and the clock after it. A repeated batch reads
    those of earlier batches only and replaces its own, so no revision is lost or written twice, and where the
    stream is cut into batches makes no difference.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decoded_stream(batch, fields=["ch", "ts"]).withColumn("tick", F.least("ts", F.unix_millis("kafka_ts"))).persist()
        try:
            earlier = F.col("batch_id") < batch_id
            before = read_if_written(spark, f"{path}/clock", "clock long, batch_id long").where(earlier).agg(F.max("clock")).first()[0]
            arrival_ms = F.unix_millis("kafka_ts")
            bucket = floor_bucket(arrival_ms, bucket_width(rows, arrival_ms, rows_per_bucket))
            clock = F.greatest("seen", F.lit(before).cast("long"))
            judged = (running_max_global(rows, ARRIVAL_ORDER, bucket, "tick", "seen")
                      .withColumn("window_start_ms", window_start(F.col("ts"), size_ms)).withColumn("window_end_ms", window_end_of(F.col("ts"), size_ms))
                      .withColumn("is_late", F.coalesce(F.col("window_end_ms") - 1 <= clock, F.lit(False)))
                      .select(*GROUP, "is_late", *ARRIVAL_ORDER)).persist()
            added = judged.groupBy(*GROUP).agg(F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late"))
            write_batch_partition(added, f"{path}/counts", batch_id)
            now = max((t for t in (before, rows.agg(F.max("tick")).first()[0]) if t is not None), default=None)
            write_batch_partition(spark.createDataFrame([(now,)], "clock long"), f"{path}/clock", batch_id)

            counts = read_if_written(spark, f"{path}/counts", COUNTS_SCHEMA)
            closing = (F.col("window_end_ms") - 1 <= F.lit(now)) & (F.lit(before is None) | (F.col("window_end_ms") - 1 > F.lit(before)))
            first = _first_counts(counts.where((F.col("batch_id") <= batch_id) & closing))
            write_batch_partition(first.unionByName(_corrections(judged.where("is_late"), counts, batch_id, rows_per_bucket)), f"{path}/revisions", batch_id)
            judged.unpersist()
        finally:
            rows.unpersist()
    return write


def _first_counts(counts: DataFrame) -> DataFrame:
    """Revision 1 of the windows that have records on time."""
    return (counts.groupBy(*GROUP).agg(F.sum("on_time").alias("cnt")).where("cnt > 0")
            .select(*GROUP, F.lit(1).cast("long").alias("revision"), F.lit(True).alias("is_add"), "cnt"))


def _corrections(late: DataFrame, counts: DataFrame, batch_id: int, rows_per_bucket: int) -> DataFrame:
    """The revisions that a batch's late records make, numbered on from those of earlier batches."""
    arrival_ms = F.unix_millis("kafka_ts")
    numbered = running_count(late, GROUP, ARRIVAL_ORDER, floor_bucket(arrival_ms, bucket_width(late, arrival_ms, rows_per_bucket)), out="nth")
    same = [F.col(c).eqNullSafe(F.col(f"their_{c}")) for c in GROUP]
    touched = late.select(*[F.col(c).alias(f"their_{c}") for c in GROUP]).distinct()
    so_far = (counts.where(F.col("batch_id") <= batch_id).join(touched, same, "left_semi").groupBy(*[F.col(c).alias(f"their_{c}") for c in GROUP])
              .agg(F.sum("on_time").alias("on_time"), F.sum(F.when(F.col("batch_id") < batch_id, F.col("late")).otherwise(0)).alias("late")))
    made = numbered.join(so_far, same).select(*GROUP, (F.col("late") + F.col("nth")).alias("i"), "on_time")
    made = made.select(*GROUP, F.expr("i + IF(on_time > 0, 1, 0)").alias("revision"), (F.col("on_time") + F.col("i")).alias("new"))
    change = lambda is_add, cnt: F.struct(F.lit(is_add).alias("is_add"), cnt.cast("long").alias("cnt"))
    withdrawn, counted = change(False, F.col("new") - 1), change(True, F.col("new"))
    return made.select(*GROUP, "revision", F.inline(F.when(F.col("revision") > 1, F.array(withdrawn, counted)).otherwise(F.array(counted))))


def open_windows(spark: SparkSession, path: str) -> DataFrame:
    """The counts of windows that the clock has not closed yet, as the revision 1 they would get if the stream ended now."""
    clock = read_if_written(spark, f"{path}/clock", "clock long, batch_id long").agg(F.max("clock")).first()[0]
    still = F.coalesce(F.col("window_end_ms") - 1 > F.lit(clock).cast("long"), F.lit(True))
    return _first_counts(read_if_written(spark, f"{path}/counts", COUNTS_SCHEMA).where(still))
