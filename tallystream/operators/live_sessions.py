"""Sessions as a live job emits them, where rows behind the watermark may be dropped.

The watermark before a row is the largest time of all earlier rows of any key. Each row spans its time plus
the gap. It joins its key's open session if the spans touch; otherwise it opens a session, or is dropped if the
watermark has passed its span. A session closes for good once the watermark has passed it.

At most one session of a key is open after any row: two would both end after the watermark and begin
before it, so they would touch. Rows in time therefore decide alone where sessions begin, which running maxima
tell, spread over many tasks. Only rows older than the first one of their session need a look in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, running_max, running_max_global
from .windows import _gap_exceeded

#: Sessions that a run leaves open for the next one.
OPEN_SCHEMA = "key string, lo long, hi long, first_ts long, cnt long"


def has_passed(watermark: Column, time: Column, gap_ms: int) -> Column:
    """Whether the span from ``time`` to ``time`` plus the gap has ended by the watermark; false without one."""
    behind = F.coalesce(F.try_subtract(watermark, time) >= gap_ms - 1, F.lit(True))
    return F.coalesce((watermark >= time) & behind, F.lit(False))


def live_sessions(rows: DataFrame, gap_ms: int, before: DataFrame | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The sessions of ``rows`` (``line_id`` in arrival order, ``key``, ``ts``), continuing the open ones in ``before``.

    Columns: ``key``, ``lo`` and ``hi`` (smallest and largest time), ``first_ts`` (time of the first row to arrive), ``cnt``
    and ``still_open``, whether the watermark after the last row has not passed the session. Rows of a session
    that are older than its first one are gathered; they are few unless most rows come late.
    """
    spark = rows.sparkSession
    before = spark.createDataFrame([], OPEN_SCHEMA) if before is None else before
    # The row with the largest time is always in a session that is still open.
    reached = before.agg(F.max("hi")).first()[0]
    bucket = floor_bucket(F.col("line_id"), bucket_width(rows, F.col("line_id"), rows_per_bucket))
    seen = running_max_global(rows.select("line_id", "key", "ts"), ["line_id"], bucket, "ts", "watermark")
    spans = seen.select("key", "line_id", F.col("ts").alias("lo"), F.col("ts").alias("hi"), F.col("ts").alias("first_ts"),
                        F.lit(1).cast("long").alias("cnt"), F.greatest("watermark", F.lit(reached).cast("long")).alias("watermark"))
    carried = before.select("key", F.lit(-(2 ** 63)).cast("long").alias("line_id"), "lo", "hi", "first_ts", "cnt",
                            F.lit(None).cast("long").alias("watermark"))
    spans = spans.union(carried).withColumn("late", has_passed(F.col("watermark"), F.col("hi"), gap_ms))
    spans = running_max(spans.withColumn("in_time", F.when(~F.col("late"), F.col("hi"))), ["key"], ["line_id"], bucket, "in_time", "newest")
    is_open = F.col("newest").isNotNull() & ~has_passed(F.col("watermark"), F.col("newest"), gap_ms)
    begins = ~F.col("late") & (~is_open | _gap_exceeded(F.col("lo"), F.col("newest"), gap_ms))
    spans = spans.withColumn("joins", ~F.col("late") | is_open).withColumn("begin", F.when(begins, F.col("lo")))
    # Sessions of a key begin at ever later times, so the time of its first row names a session.
    spans = running_max(spans, ["key"], ["line_id"], bucket, "begin", "session", inclusive=True).where("joins AND session IS NOT NULL")
    main = spans.where("lo >= session").groupBy("key", "session").agg(
        F.max("hi").alias("hi"), F.min_by("first_ts", "line_id").alias("first_ts"), F.sum("cnt").alias("cnt"))
    older = spans.where("lo < session").groupBy("key", "session").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "late", F.col("lo").alias("ts")))).alias("older"))

    def extend(session: Column, row: Column) -> Column:
        touches = ~row["late"] | F.coalesce(F.try_subtract(session["lo"], row["ts"]) <= gap_ms, F.lit(False))
        return F.when(touches, F.struct(F.least(session["lo"], row["ts"]).alias("lo"), (session["more"] + 1).alias("more"))).otherwise(session)

    start = F.struct(F.col("session").alias("lo"), F.lit(0).cast("long").alias("more"))
    older = older.select("key", "session", F.aggregate("older", start, extend).alias("found"))
    latest = max((t for t in (reached, rows.agg(F.max("ts")).first()[0]) if t is not None), default=None)
    return main.join(older, ["key", "session"], "left").select(
        "key", F.coalesce("found.lo", "session").alias("lo"), "hi", "first_ts",
        (F.col("cnt") + F.coalesce("found.more", F.lit(0))).alias("cnt"),
        (~has_passed(F.lit(latest).cast("long"), F.col("hi"), gap_ms)).alias("still_open"))
