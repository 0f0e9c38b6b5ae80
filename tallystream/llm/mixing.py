"""Mixing sources to target weights without chance runs of one source.

A mix takes equal blocks of words from the sources, one per slot. The slots run through the points of a
golden-ratio sequence; each point falls into one source's part of the cumulative targets. Such points fill
the unit interval evenly from the first on, so every stretch of slots has the sources in about the target
shares. The n-th slot of a source takes its n-th block. A source's blocks come from its documents in
shuffled order, laid end to end and repeated as often as the target asks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.operators.ordered import floor_bucket, running_count, running_sum
from tallystream.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix and at most of one source, as multiples of what there is.
MIX_SHARE, MAX_REPEATS = 1.5, 2.0
BLOCK_WORDS = 4096
#: Documents or slots that one task numbers.
ROWS_PER_BUCKET = 10_000
SEED = 17

_GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   repeats: float = MAX_REPEATS) -> DataFrame:
    """From rows with ``source`` and ``size``: one row per source with its ``place`` by name (null last),
    ``source_size`` and ``target``, the words that the mix takes from it.

    A target is the source's weight times one common factor, or the source's limit if that is less. The
    factor is the largest that results if the sources reach their limits one after another.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    limits = (totals.withColumn("place", place).withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(repeats))))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(
        F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    factor = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (limits.withColumn("factor", factor).withColumn("factor", F.max("factor").over(Window.partitionBy()))
            .select("source", "place", "source_size", F.least("limit", F.col("factor") * F.col("weight")).alias("target")))


def source_schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, the ``place`` of its source, and ``block``, which of the source's blocks it takes.

    One row per source reaches the driver. A source that the points serve once too often skips that slot; one
    that they serve too rarely gets its last slots at the end.
    """
    sources = targets.select("place", F.floor("target").alias("words")).orderBy("place").collect()
    places = np.array([s.place for s in sources], np.int32)
    edges = np.cumsum([float(s.words) for s in sources])
    total = int(edges[-1]) if len(edges) else 0
    slots = -(-total // block_words)

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.modf((batch.column(0).to_numpy() + 0.5) * _GOLDEN)[0]
            at = np.searchsorted(edges, points * total, side="right")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places[at])], ["slot", "place"])

    served = spark.range(slots).mapInArrow(serve, "slot long, place int")
    ranked = running_count(served, ["place"], ["slot"], floor_bucket(F.col("slot"), ROWS_PER_BUCKET), out="n")
    needed = targets.select("place", F.ceil(F.floor("target") / block_words).alias("needed"))
    regular = ranked.join(needed, "place").where("n <= needed").select("slot", "place", (F.col("n") - 1).alias("block"))
    short = needed.join(served.groupBy("place").agg(F.count("*").alias("n")), "place", "left").where("coalesce(n, 0) < needed")
    last = short.select("place", F.explode(F.sequence(F.coalesce("n", F.lit(0)), F.col("needed") - 1)).alias("block"))
    last = last.select((F.row_number().over(Window.orderBy("block", "place")) + slots - 1).alias("slot"), "place", "block")
    return regular.union(last)


def sized_documents(documents: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and ``turn``, the document's place in the shuffled order."""
    return documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col, source_col).alias("turn"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, repeats: float = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, as two frames.

    The first has a row per document: ``doc_id``, ``turn``, ``place`` of its source, ``start`` among the source's
    words, ``size``, ``source_size`` and ``target``. The second has a row per piece of a document in the mix:
    ``slot``, ``place``, ``start``, ``turn`` and ``doc_id`` of the document, ``pass`` (how often its source had been used up),
    ``first`` word and number of ``words``. Read by slot, the pieces are the mix.

    A source's pieces add up to its target, rounded down, and hold no word more often than its limit. Null
    and blank texts have no words and no pieces. Documents without a source are a source of their own, the last.
    Repeated rows count each time. Other columns, whatever their names, are ignored. An empty table gives
    empty frames. The same rows and seed give the same mix.
    """
    sized = settle(sized_documents(documents, id_col, text_col, source_col, seed))
    targets = settle(source_targets(sized, weights, share, repeats))
    placed = sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")
    buckets = max(1, sized.count() // ROWS_PER_BUCKET)
    lined = running_sum(placed, ["place"], ["turn", "doc_id", "size"], floor_bucket(F.col("turn"), min(2 ** 64 // buckets, 2 ** 63 - 1)),
                        value="size", out="end")
    lined = settle(lined.select("doc_id", "turn", "place", (F.col("end") - F.col("size")).alias("start"), "size", "source_size", "target"))
    passes = (lined.where("size > 0 AND start < floor(target)")
              .withColumn("pass", F.explode(F.expr("sequence(0L, (floor(target) - 1 - start) div source_size)")))
              .withColumn("from", F.expr("pass * source_size + start")).withColumn("to", F.expr("least(from + size, floor(target))")))
    pieces = (passes.withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")))
              .withColumn("head", F.greatest("from", F.col("block") * block_words))
              .withColumn("tail", F.least("to", (F.col("block") + 1) * block_words)))
    schedule = source_schedule(documents.sparkSession, targets, block_words)
    mixed = pieces.join(schedule, ["place", "block"]).select(
        "slot", "place", "start", "turn", "doc_id", "pass", F.expr("head - from").alias("first"), F.expr("tail - head").alias("words"))
    return lined, mixed


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = SEED, **options) -> DataFrame:
    """The mix as documents with the columns of the input: a row for each time a document is taken. Where a
    target ends inside a document, the text ends there too, with its words joined by spaces."""
    _, mixed = mix_sources(documents, id_col, text_col, source_col, seed=seed, **options)
    taken = mixed.groupBy("turn", "place", "start", "pass").agg(F.sum("words").alias("__words")).select(F.col("turn").alias("__turn"), "__words")
    texts = documents.withColumn("__turn", F.xxhash64(F.lit(seed), id_col, text_col, source_col)).dropDuplicates(["__turn"])
    words = F.regexp_extract_all(text_col, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")) > F.col("__words"),
                 F.array_join(F.slice(words, 1, F.col("__words").cast("int")), " ")).otherwise(F.col(text_col))
    return texts.join(taken, "__turn").withColumn(text_col, cut).select(documents.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix of the whole ``documents`` table takes of each document, in how many ``pieces``, and the
    ``first_slot`` that holds one; null where nothing is taken."""
    lined, mixed = mix_sources(read_table(spark, folder, "documents"))
    taken = mixed.groupBy("place", "start").agg(F.sum("words").alias("taken"), F.count("*").alias("pieces"), F.min("slot").alias("first_slot"))
    some = lined.where("size > 0").join(taken, ["place", "start"], "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("taken", "pieces")]
    every = some.select("doc_id", "size", "source_size", "target", *counts, "first_slot")
    none = [F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long")]
    return every.union(lined.where("size = 0").select("doc_id", "size", "source_size", "target", *none))
