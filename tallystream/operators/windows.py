"""Event-time windows over integer epoch-millisecond times, for batch tables.

Windows are ``[start, start + size)`` aligned to epoch 0 (floor semantics for negative times).
Counts and sums use partial aggregation, so a hot key is combined inside every map task
before the shuffle. Session windows need an order per key; :func:`session_windows` splits
each key's time line into buckets so a hot key is not sessionized by one task.

For streams, :mod:`tallystream.streaming.jobs` uses Spark's ``window`` and
``session_window`` with a watermark; these batch forms give the same final rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import DEFAULT_ROWS_PER_BUCKET, _key_slots, bucket_width, floor_bucket


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts``: ``floor(ts / size) * size`` (null where
    that falls outside the long range)."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_ms).cast("long")))


def window_end(start: Column, size_ms: int) -> Column:
    """``start + size`` (null where that falls outside the long range)."""
    return F.try_add(start, F.lit(size_ms).cast("long"))


def window_end_of(ts: Column, size_ms: int) -> Column:
    """End of the tumbling window holding ``ts``, computed from ``ts`` so it exists even
    where the window's start is below the long range (null only above it)."""
    size = F.lit(size_ms).cast("long")
    return F.try_add(ts, size - F.pmod(ts, size))


def _first_by_arrival(first_col: str | None, arrival: str | None):
    if first_col is None:
        return []
    if arrival is None:
        raise ValueError("carrying a first value needs an arrival-order column")
    return [F.min_by(F.col(first_col), F.col(arrival)).alias(f"first_{first_col}")]


def tumbling(df: DataFrame, keys: list[str], ts: str, size_ms: int, measures: list[Column],
             first_col: str | None = None, arrival: str | None = None) -> DataFrame:
    """One row per key and non-empty window: keys, window_start_ms, window_end_ms, optional
    ``first_<first_col>`` (value of the earliest-arriving row), then ``measures``."""
    start = window_start(F.col(ts), size_ms)
    grouped = df.groupBy(*keys, start.alias("window_start_ms"))
    out = grouped.agg(*_first_by_arrival(first_col, arrival), *measures)
    return out.select(*keys, "window_start_ms",
                      window_end(F.col("window_start_ms"), size_ms).alias("window_end_ms"),
                      *[c for c in out.columns if c not in (*keys, "window_start_ms")])


def sliding(df: DataFrame, keys: list[str], ts: str, size_ms: int, slide_ms: int,
            measures: list[Column], first_col: str | None = None,
            arrival: str | None = None) -> DataFrame:
    """Windows ``[s, s + size)`` for every multiple ``s`` of ``slide``; a row belongs to each
    window that holds it (``ceil(size / slide)`` or one fewer). Same output as :func:`tumbling`; the named ``measures``
    must be sums or counts.

    Rows are added up first in stretches that no window cuts, and only these sums are copied into the windows."""
    stretch = math.gcd(size_ms, slide_ms)
    kept = [] if arrival is None else [F.min(arrival).alias("__arrival")]
    parts = df.groupBy(*keys, window_start(F.col(ts), stretch).alias("__t")).agg(*_first_by_arrival(first_col, arrival), *kept, *measures)
    sums = [c for c in parts.columns if c not in (*keys, "__t", "__arrival", f"first_{first_col}")]
    last = window_start(F.col("__t"), slide_ms)
    expanded = (parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(-(-size_ms // slide_ms) - 1))).alias("__i"))
                .withColumn("__s", F.try_subtract(last, F.col("__i") * F.lit(slide_ms).cast("long")))
                .where(F.col("__s").isNotNull()
                       & (F.coalesce(window_end(F.col("__s"), size_ms) > F.col("__t"), F.lit(True)))))
    first = [] if first_col is None else [F.min_by(f"first_{first_col}", "__arrival").alias(f"first_{first_col}")]
    out = expanded.groupBy(*keys, F.col("__s").alias("window_start_ms")).agg(*first, *[F.sum(c).alias(c) for c in sums])
    return out.select(*keys, "window_start_ms",
                      window_end(F.col("window_start_ms"), size_ms).alias("window_end_ms"),
                      *[c for c in out.columns if c not in (*keys, "window_start_ms")])


def _gap_exceeded(current: Column, previous: Column, gap_ms: int) -> Column:
    """True when ``current`` starts a new session after ``previous`` (none, or more than the
    gap later). A difference too large for a long is certainly more than the gap."""
    return F.coalesce(F.try_subtract(current, previous) > F.lit(gap_ms), F.lit(True))


def session_windows(df: DataFrame, keys: list[str], ts: str, gap_ms: int, arrival: str,
                    count_col: str | None = None, first_col: str | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, sessions of rows whose consecutive times (sorted by ``ts``) differ by at most
    ``gap_ms``; rows exactly one gap apart share a session. Output: keys, window_start_ms =
    smallest ts, window_end_ms = largest ts + gap, optional ``first_<first_col>`` (value of the
    row with the smallest ``arrival``), cnt = number of rows, or sum of ``count_col``.

    Plan: time is cut into buckets; sessions are found inside each (key, bucket) in parallel.
    Only the first and last session of a bucket can reach into a neighbouring bucket, so just
    those (at most two per bucket) are merged per key in a second, small pass; all other
    sessions are already final.
    """
    width = bucket_width(df, F.col(ts), rows_per_bucket)
    types = {k: df.schema[k].dataType for k in keys}
    slots_df, slots = _key_slots(df, keys)
    part = slots + ["__b"]
    weight = F.col(count_col).cast("long") if count_col else F.lit(1).cast("long")
    carry = F.col(first_col) if first_col else F.lit(None).cast("long")
    staged = (slots_df.select(*slots, F.col(ts).alias("__t"), F.col(arrival).alias("__a"),
                              weight.alias("__w"), carry.alias("__f"))
              .withColumn("__b", floor_bucket(F.col("__t"), width))
              .repartition(*part))
    w_order = Window.partitionBy(*part).orderBy("__t", "__a")
    local = (staged.withColumn("__prev", F.lag("__t").over(w_order))
             .withColumn("__new", F.when(_gap_exceeded(F.col("__t"), F.col("__prev"), gap_ms), 1).otherwise(0))
             .withColumn("__sid", F.sum("__new").over(w_order.rowsBetween(Window.unboundedPreceding, 0))))
    # Fixed-width buffers only, so both aggregates below are hash aggregates.
    pieces = (local.groupBy(*part, "__sid")
              .agg(F.min("__t").alias("__lo"), F.max("__t").alias("__hi"),
                   F.sum("__w").alias("__cnt"),
                   F.min("__a").alias("__fa"), F.min_by("__f", "__a").alias("__ff")))
    pieces = pieces.withColumn("__last_sid", F.max("__sid").over(Window.partitionBy(*part)))
    edge = (F.col("__sid") == 1) | (F.col("__sid") == F.col("__last_sid"))
    inner = pieces.where(~edge)
    edges = pieces.where(edge)
    w_key = Window.partitionBy(*slots).orderBy("__lo")
    merged = (edges.withColumn("__prev_hi", F.lag("__hi").over(w_key))
              .withColumn("__new", F.when(_gap_exceeded(F.col("__lo"), F.col("__prev_hi"), gap_ms), 1).otherwise(0))
              .withColumn("__mid", F.sum("__new").over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*slots, "__mid")
              .agg(F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi"),
                   F.sum("__cnt").alias("__cnt"),
                   F.min("__fa").alias("__fa"), F.min_by("__ff", "__fa").alias("__ff")))
    keys_back = [F.when(F.col(f"__kn{i}"), F.lit(None).cast(types[k])).otherwise(F.col(f"__kv{i}")).alias(k)
                 for i, k in enumerate(keys)]
    cols = [*keys_back, F.col("__lo").alias("window_start_ms"),
            window_end(F.col("__hi"), gap_ms).alias("window_end_ms")]
    if first_col:
        cols.append(F.col("__ff").alias(f"first_{first_col}"))
    cols.append(F.col("__cnt").alias("cnt"))
    return inner.select(*cols).unionByName(merged.select(*cols))
