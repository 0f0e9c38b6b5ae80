"""Which rows an event-time watermark drops from tumbling windows.

The watermark before a row is the largest event time among rows that arrived earlier (a
zero delay); a row is dropped when its window has already fired, that is when
``window_end - 1 <= watermark``. The running maximum over the whole arrival order is computed
range by range (see :func:`tallystream.operators.ordered.running_max_global`), so no task
sees the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import running_max_global
from .windows import window_end_of


def late_rows(df: DataFrame, arrival: list[Column | str], bucket: Column, ts: str, size_ms: int,
              delay_ms: int = 0) -> DataFrame:
    """Rows dropped by a watermark of ``max(ts seen) - delay_ms`` from tumbling windows of
    ``size_ms``; adds watermark_ms and window_end_ms. ``arrival`` must order rows totally;
    ``bucket`` is non-decreasing along it (see
    :func:`tallystream.operators.ordered.running_max_global`)."""
    marked = running_max_global(df, order=arrival, bucket=bucket, value=ts, out="__maxts")
    watermark = F.col("__maxts") - F.lit(delay_ms)
    end = window_end_of(F.col(ts), size_ms)
    return (marked.withColumn("watermark_ms", watermark)
            .withColumn("window_end_ms", end)
            .where(F.col("watermark_ms").isNotNull() & (F.col("window_end_ms") - 1 <= F.col("watermark_ms")))
            .drop("__maxts"))
