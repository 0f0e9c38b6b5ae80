"""Per-key running values in arrival order, spread over many tasks.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a
key holding a third of the input would be processed by a single core. Here the arrival order
is cut into consecutive *buckets* (ranges of a monotone bucket column, such as arrival time
divided by a width). Work then runs per (key, bucket):

1. one shuffle on (key, bucket); within each group the rows are numbered in order;
2. a small table of per-(key, bucket) totals gets a per-key prefix sum over buckets
   (its rows are one per non-empty bucket, not one per record);
3. each row's running value = its bucket's prefix + its position within the bucket.

The per-bucket table is joined back on (key, bucket): the large side already has that
partitioning, and adaptive execution broadcasts the small side when its measured size allows.

Keys are compared null-safely: a null key is a group of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per (key, bucket) group to aim for when a width is derived from the data.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Groups that keys are counted in to find large ones. Together they should hold far more rows than one key.
KEY_GROUPS = 65_536


def bucket_width(df: DataFrame, order_value: Column, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 weight: Column | None = None) -> int:
    """A bucket width for ``order_value`` (an integer column) that gives about
    ``rows_per_bucket`` rows per bucket, from one pass over that column only. With
    ``weight``, each input row stands for that many rows to be bucketed (such as the tokens of
    a line).

    The width is sized on the span holding the middle 98% of the values, so a few far-off
    values (such as times in the wrong unit) do not stretch it; values outside that span
    get buckets of the same width, which are sparse.
    """
    total = F.count(order_value) if weight is None else F.sum(F.when(order_value.isNotNull(), weight))
    stats = df.agg(total.alias("n"),
                   F.percentile_approx(order_value, [0.01, 0.99], 1_000).alias("q")).first()
    if not stats or not stats["n"] or not stats["q"]:
        return 1
    lo, hi = int(stats["q"][0]), int(stats["q"][1])
    inside = max(1.0, 0.98 * stats["n"])
    return min(max(1, math.ceil((hi - lo + 1) * rows_per_bucket / inside)), 2 ** 63 - 1)


def has_large_key(df: DataFrame, keys: list[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> bool:
    """Whether a key may have more than a tenth of ``rows_per_bucket`` rows. Smaller ones need no buckets: a task takes many of
    them. Rows are counted by hash of the key, so that what is shuffled does not grow with the number of keys."""
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("group")
    largest = df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return largest is not None and largest * 10 > rows_per_bucket


def floor_bucket(order_value: Column, width: int) -> Column:
    """Bucket id of an integer value: the largest multiple of ``width`` not above it.
    Non-decreasing in the value, exact in integer arithmetic."""
    value = order_value.cast("long")
    # Values within one width of the smallest long share the lowest bucket.
    return F.coalesce(F.try_subtract(value, F.pmod(value, F.lit(width).cast("long"))),
                      F.lit(-(2 ** 63)).cast("long"))


def _key_slots(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Adds a non-null stand-in and a null flag per key so equality is null-safe and joins,
    windows and aggregates all partition on the same plain columns."""
    slots, cols = [], []
    for i, name in enumerate(keys):
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StringType):
            filler = F.lit("")
        elif isinstance(dtype, T.NumericType):
            filler = F.lit(0).cast(dtype)
        elif isinstance(dtype, T.BooleanType):
            filler = F.lit(False)
        else:
            filler = F.lit(None).cast(dtype)
        cols += [F.coalesce(F.col(name), filler).alias(f"__kv{i}"), F.col(name).isNull().alias(f"__kn{i}")]
        slots += [f"__kv{i}", f"__kn{i}"]
    return df.select("*", *cols), slots


def _restore_keys(df: DataFrame, keys: list[str], types: dict) -> list[Column]:
    return [F.when(F.col(f"__kn{i}"), F.lit(None).cast(types[k])).otherwise(F.col(f"__kv{i}")).alias(k)
            for i, k in enumerate(keys)]


def _stage(df: DataFrame, keys: list[str], bucket: Column) -> tuple[DataFrame, list[str], list[str], dict]:
    """Keys as null-safe slots plus the bucket, hash-partitioned on (slots, bucket). Only the
    slots, bucket and the frame's other columns cross the shuffle; the key columns are rebuilt
    from the slots afterwards, so every branch reading the shuffle needs the same columns and
    Spark reuses the one exchange."""
    types = {k: df.schema[k].dataType for k in keys}
    payload = [c for c in df.columns if c not in keys]
    slots_df, slots = _key_slots(df, keys)
    part = slots + ["__b"]
    staged = slots_df.select(*slots, bucket.alias("__b"), *payload).repartition(*part)
    return staged, slots, part, types


def _prefix_before(totals: DataFrame, slots: list[str], part: list[str], sums: dict) -> DataFrame:
    """Per (key, bucket): sums of the per-bucket totals over the key's earlier buckets."""
    before = Window.partitionBy(*slots).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*part, *[F.coalesce(F.sum(src).over(before), F.lit(0)).cast("long").alias(dst)
                                  for src, dst in sums.items()])


def _drop_copies(staged: DataFrame, part: list[str], order: list[Column | str],
                 dedupe_on: list[str]) -> DataFrame:
    """Keeps one row of each run of rows tying on the whole ``order`` (copies of a record sit
    next to each other in it). Runs inside the (key, bucket) partitions, reusing their sort."""
    names = {o for o in order if isinstance(o, str)}
    missing = [c for c in dedupe_on if c not in names]
    if missing:
        raise ValueError(f"order must include the identity columns {missing}")
    ident = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    w = Window.partitionBy(*part).orderBy(*order)
    return (staged.withColumn("__dup", F.coalesce(F.lag(ident).over(w).eqNullSafe(ident), F.lit(False)))
            .where(~F.col("__dup")).drop("__dup"))


def _input_totals(df: DataFrame, keys: list[str], bucket: Column, part: list[str],
                  value: str | None = None) -> DataFrame:
    """Per-(key, bucket) row counts (and sums of ``value``) straight from the input: partial
    aggregation leaves one row per task and (key, bucket) to shuffle."""
    src, _ = _key_slots(df, keys)
    src = src.withColumn("__b", bucket)
    aggs = [F.count(F.lit(1)).alias("__n")] + ([F.sum(value).alias("__s")] if value else [])
    return src.groupBy(*part).agg(*aggs)


def running_count(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
                  out: str = "cnt", dedupe_on: list[str] | None = None,
                  recount_input: bool = False) -> DataFrame:
    """Adds ``out``: the 1-based position of each row among its key's rows in ``order``.

    ``bucket`` must be non-decreasing along ``order`` and never null (for example an arrival-time
    bucket when arrival time leads the order); a struct compares field by field. ``dedupe_on`` names columns that identify a record:
    rows tying on the whole ``order`` (which must include those columns) are copies of one
    record and are kept once. Copies must share key and bucket, as whole-row copies do; they
    are dropped inside the same shuffle and sort as the numbering.

    The per-bucket totals come from the numbered rows (sorted a second time, from the same
    shuffle). With ``recount_input`` they come from a partially aggregated second pass over
    the input instead, which is cheaper when the input is a scan with light projections;
    it cannot drop copies, so it excludes ``dedupe_on``.
    """
    if recount_input and dedupe_on:
        raise ValueError("recount_input counts every input row; it cannot drop copies")
    staged, slots, part, types = _stage(df, keys, bucket)
    if dedupe_on:
        staged = _drop_copies(staged, part, order, dedupe_on)
    local = staged.withColumn("__pos", F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long"))
    if recount_input:
        totals = _input_totals(df, keys, bucket, part)
    else:
        totals = local.groupBy(*part).agg(F.max("__pos").alias("__n"))
    prefix = _prefix_before(totals, slots, part, {"__n": "__base"})
    joined = local.join(prefix, on=part, how="left")
    rest = [c for c in staged.columns if c not in part]
    return joined.select(*_restore_keys(joined, keys, types), *rest,
                         (F.col("__base") + F.col("__pos")).alias(out))


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
                value: str, out: str, position: str | None = None,
                dedupe_on: list[str] | None = None, recount_input: bool = False) -> DataFrame:
    """Adds ``out``: per key, the sum of ``value`` over rows at or before this one in
    ``order``; optionally ``position`` too (the 1-based running count). Same bucketed plan as
    :func:`running_count`, including ``dedupe_on`` and ``recount_input``."""
    if recount_input and dedupe_on:
        raise ValueError("recount_input counts every input row; it cannot drop copies")
    staged, slots, part, types = _stage(df, keys, bucket)
    if dedupe_on:
        staged = _drop_copies(staged, part, order, dedupe_on)
    w_local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = (staged.withColumn("__pos", F.count(F.lit(1)).over(w_local).cast("long"))
             .withColumn("__acc", F.sum(value).over(w_local)))
    if recount_input:
        totals = _input_totals(df, keys, bucket, part, value)
    else:
        totals = local.groupBy(*part).agg(F.max("__pos").alias("__n"), F.sum(value).alias("__s"))
    prefix = _prefix_before(totals, slots, part, {"__n": "__nb", "__s": "__sb"})
    joined = local.join(prefix, on=part, how="left")
    rest = [c for c in staged.columns if c not in part]
    cols = [*_restore_keys(joined, keys, types), *rest, (F.col("__sb") + F.col("__acc")).alias(out)]
    if position:
        cols.append((F.col("__nb") + F.col("__pos")).alias(position))
    return joined.select(*cols)


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], bucket: Column | None, columns: list[str]) -> DataFrame:
    """Adds ``before`` and ``after``: ``columns`` of the key's previous and next row in ``order`` as structs, null at its ends,
    and ``position``, counted from 1. ``bucket`` is as in :func:`running_count`; neighbours are also found across buckets,
    from a small table of each bucket's first and last row. ``order`` must tell a key's rows apart.

    Without a ``bucket`` each key is worked on whole, in one shuffle, which rows already placed by ``keys`` do not need
    again. That suits keys of few rows each, see :func:`has_large_key`."""
    if bucket is None:
        along = Window.partitionBy(*keys).orderBy(*order)
        # Moved column by column: a struct of them would cross the shuffle next to the columns themselves.
        beside = lambda moved: F.when(moved(F.lit(True)).over(along), F.struct(*[moved(c).over(along).alias(c) for c in columns]))
        return df.select(*keys, *[c for c in df.columns if c not in keys], beside(F.lag).alias("before"), beside(F.lead).alias("after"),
                         F.row_number().over(along).cast("long").alias("position"))
    row, place = F.struct(*columns), F.struct(*order)
    staged, slots, part, types = _stage(df, keys, bucket)
    inside, across = Window.partitionBy(*part).orderBy(*order), Window.partitionBy(*slots).orderBy("__b")
    edges = staged.groupBy(*part).agg(F.min_by(row, place).alias("__first"), F.max_by(row, place).alias("__last"), F.count(F.lit(1)).alias("__n"))
    edges = edges.select(*part, F.lag("__last").over(across).alias("__in"), F.lead("__first").over(across).alias("__out"),
                         (F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias("__base"))
    local = staged.select("*", F.lag(row).over(inside).alias("__lag"), F.lead(row).over(inside).alias("__lead"), F.row_number().over(inside).alias("__pos"))
    joined = local.join(edges, on=part, how="left")
    return joined.select(*_restore_keys(joined, keys, types), *[c for c in staged.columns if c not in part],
                         F.coalesce("__lag", "__in").alias("before"), F.coalesce("__lead", "__out").alias("after"),
                         (F.col("__base") + F.col("__pos")).alias("position"))


def running_reduce(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str,
                   combine, out: str) -> DataFrame:
    """Adds ``out``: per key, ``value`` folded with ``combine`` over rows at or before this one
    in ``order``. ``combine`` is an associative binary NumPy ufunc (``np.add``,
    ``np.maximum``, ``np.minimum``, ``np.multiply``, ``np.bitwise_or``, ...), applied with its
    vectorized ``accumulate``.

    Associativity lets the fold run per (key, bucket) in parallel: each bucket folds its own
    rows, a small per-key table folds the buckets' totals, and each row combines its bucket's
    prefix with its local result. ``order`` names plain columns.
    """
    import numpy as np
    import pandas as pd

    staged, slots, part, types = _stage(df, keys, bucket)
    value_type = df.schema[value].dataType
    local_schema = T.StructType(staged.schema.fields + [T.StructField("__acc", value_type)])

    def fold_bucket(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order, kind="stable", ignore_index=True)
        frame["__acc"] = combine.accumulate(frame[value].to_numpy())
        return frame

    local = staged.groupBy(*part).applyInPandas(fold_bucket, local_schema)
    totals = local.groupBy(*part).agg(F.max_by("__acc", F.struct(*order)).alias("__t"))
    prefix_schema = T.StructType([f for f in totals.schema.fields if f.name in part]
                                 + [T.StructField("__p", value_type), T.StructField("__has", T.BooleanType())])

    def fold_prefix(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("__b", kind="stable", ignore_index=True)
        running = combine.accumulate(frame["__t"].to_numpy())
        frame["__p"] = np.concatenate([running[:1], running[:-1]]) if len(frame) else running
        frame["__has"] = np.arange(len(frame)) > 0
        return frame[[*part, "__p", "__has"]]

    prefix = totals.groupBy(*slots).applyInPandas(fold_prefix, prefix_schema)
    joined = local.join(prefix, on=part, how="left")
    folded = F.when(F.col("__has"), _ufunc_column(combine, F.col("__p"), F.col("__acc"))).otherwise(F.col("__acc"))
    rest = [c for c in staged.columns if c not in part]
    return joined.select(*_restore_keys(joined, keys, types), *rest, folded.alias(out))


def _ufunc_column(combine, left: Column, right: Column) -> Column:
    """The ufunc as a Spark expression, so the final combine stays in the JVM."""
    import numpy as np

    table = {np.add: left + right, np.multiply: left * right,
             np.maximum: F.greatest(left, right), np.minimum: F.least(left, right),
             np.bitwise_or: left.bitwiseOR(right), np.bitwise_and: left.bitwiseAND(right),
             np.bitwise_xor: left.bitwiseXOR(right)}
    if combine not in table:
        raise ValueError(f"unsupported combine function {combine!r}")
    return table[combine]


def count_window(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
                 size: int, slide: int, value: str | None = None,
                 ordinal: str = "ordinal", total: str = "total",
                 dedupe_on: list[str] | None = None) -> DataFrame:
    """Per key, at every ``slide``-th row (ordinals slide, 2*slide, ...), the sum of ``value``
    over that key's last ``size`` rows (fewer at the start). Rows in between emit nothing.

    With ``value=None`` every row weighs 1 and the total is ``min(ordinal, size)``. Otherwise
    total(k) = S(k) - S(k - size) for the running sum S, the second term found by an equi-join
    on (key, ordinal), which has no hot keys. ``dedupe_on`` is as in :func:`running_count`.
    """
    if value is None:
        ranked = running_count(df, keys, order, bucket, out=ordinal, dedupe_on=dedupe_on)
        fired = ranked.where(F.pmod(F.col(ordinal), F.lit(slide)) == 0)
        return fired.withColumn(total, F.least(F.col(ordinal), F.lit(size)).cast("long"))
    ranked = running_sum(df, keys, order, bucket, value=value, out="__S", position=ordinal,
                         dedupe_on=dedupe_on)
    fired = ranked.where(F.pmod(F.col(ordinal), F.lit(slide)) == 0)
    slots_df, slots = _key_slots(fired, keys)
    earlier_df, _ = _key_slots(ranked, keys)
    earlier = earlier_df.select(*slots, (F.col(ordinal) + F.lit(size)).alias("__k"),
                                F.col("__S").alias("__S_old"))
    left = slots_df.withColumn("__k", F.col(ordinal))
    joined = left.join(earlier, on=slots + ["__k"], how="left")
    return (joined.withColumn(total, F.col("__S") - F.coalesce(F.col("__S_old"), F.lit(0)))
            .drop(*slots, "__k", "__S", "__S_old"))


def running_max(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column, value: str, out: str,
                inclusive: bool = False) -> DataFrame:
    """Adds ``out``: the largest ``value`` over the key's rows before this one in ``order`` (or up to and
    including it when ``inclusive``); null when there is none. Same bucketed plan as :func:`running_count`."""
    staged, slots, part, types = _stage(df, keys, bucket)
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    earlier = Window.partitionBy(*slots).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (staged.groupBy(*part).agg(F.max(value).alias("__bm"))
              .select(*part, F.max("__bm").over(earlier).alias("__pm")))
    joined = staged.withColumn("__m", F.max(value).over(within)).join(prefix, on=part, how="left")
    rest = [c for c in staged.columns if c not in part]
    return joined.select(*_restore_keys(joined, keys, types), *rest, F.greatest("__m", "__pm").alias(out))


def running_max_global(df: DataFrame, order: list[Column | str], bucket: Column, value: str, out: str,
                       inclusive: bool = False) -> DataFrame:
    """Adds ``out``: the largest ``value`` over all rows before this one in ``order`` (or up to
    and including it when ``inclusive``); null when there is none. ``order`` must be total
    (no ties) and ``bucket`` non-decreasing along it.

    The global order is cut into buckets; each bucket is handled by its own task, and the
    maxima of earlier buckets come from a small per-bucket table (one row per bucket).
    """
    bucketed = df.withColumn("__b", F.coalesce(bucket, F.lit(0).cast("long")))
    # Per-bucket maxima straight from the input: partial aggregation leaves one row per task
    # and bucket to shuffle, instead of a second shuffle of the rows. The maxima are taken
    # over buckets with rows, which is every bucket; using the row count keeps a
    # duplicate-removing step that feeds ``df`` in this branch too (a maximum alone would let
    # the optimizer drop it), so that step's shuffle is reused instead of the input being read
    # and decoded again.
    totals = bucketed.groupBy("__b").agg(F.max(value).alias("__bm"), F.count(F.lit(1)).alias("__rows"))
    frame_end = 0 if inclusive else -1
    local = bucketed.repartition("__b").withColumn(
        "__m", F.max(value).over(Window.partitionBy("__b").orderBy(*order)
                                 .rowsBetween(Window.unboundedPreceding, frame_end)))
    prefix = totals.select("__b", F.max(F.when(F.col("__rows") > 0, F.col("__bm"))).over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)).alias("__pm"))
    joined = local.join(prefix, on="__b", how="left")
    return joined.withColumn(out, F.greatest(F.col("__m"), F.col("__pm"))).drop("__b", "__m", "__pm")
