"""Finds passages of benchmark items in training documents.

A document is contaminated where it repeats a window of consecutive words of an item. Comparing all windows
would move the whole corpus, so both sides are winnowed first: of the hashed k-word runs inside each window
only the smallest is kept. Equal windows hold equal runs and so keep the same hash; a document that shares no
kept hash with the benchmark shares no window. Hits are then extended to whole windows, word by word.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.sources.tables import read_table

WINDOW_WORDS = 10
#: Rows that may be sent to every executor, as counted before; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def plain_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of ASCII letters and digits and of all other characters
    beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_prints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Adds ``prints``, the winnowed hashes of ``words`` for windows of each of the lengths."""
    runs = {n: (n + 2) // 2 for n in lengths}
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    def run(size: int) -> Column:
        return F.transform("hashes", lambda h, i: F.xxhash64(F.lit(size), h, *[F.get("hashes", i + k) for k in range(1, size)]))

    def kept(length: int, size: int) -> Column:
        windows = F.slice(f"run{length}", F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(0)))
        if length == size:
            return windows
        return F.transform(windows, lambda h, i: F.least(h, *[F.get(f"run{length}", i + k) for k in range(1, length - size + 1)]))

    df = df.withColumns({f"run{n}": run(size) for n, size in runs.items()})
    prints = reduce(F.concat, [kept(n, size) for n, size in runs.items()], F.array().cast("array<long>"))
    return df.withColumn("prints", F.array_distinct(prints)).drop("hashes", *[f"run{n}" for n in runs])


def windows_of(words: Column, length: int) -> Column:
    """All windows of ``length`` words as structs of the first word's place, the length and the text."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(words, i, length), " ").alias("window")))


def every_window(df: DataFrame, lengths: list[int]) -> DataFrame:
    """The frame with a row for each window of ``words``: ``at``, ``length`` and ``window`` take its place.

    Outer generators here and below: before others, Spark filters out empty lists by computing them once more.
    """
    fitting = [F.when(F.size("words") >= n, windows_of(F.col("words"), n)).otherwise(F.array()) for n in lengths]
    return df.select(*[c for c in df.columns if c != "words"], F.inline_outer(reduce(F.concat, fitting))).where("window IS NOT NULL")


def small(df: DataFrame) -> DataFrame:
    """A settled frame, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a repeated window), ``items`` (ids of the
    items with such windows, as sorted texts) and ``contaminated``.

    An item with fewer words than a window is one window; an item without words never occurs. Null texts have
    no words, and null item ids count as no item but still mark words. Repeated rows and null document ids
    each get a row. Other columns of the inputs, whatever their names, are ignored; an empty table on either side
    gives no hits.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), plain_words(F.col(item_text_col)).alias("words"))
    items = settle(items.where(F.size("words") > 0).withColumn("fits", F.least(F.size("words"), F.lit(window))))
    lengths = [r.fits for r in items.select("fits").distinct().orderBy("fits").collect()]
    digest = F.xxhash64(text_col).alias("digest")
    texts = documents.select(F.col(id_col).alias("doc_id"), digest, plain_words(F.col(text_col)).alias("words"))
    if not lengths:
        return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    known, asked = [], []
    for n in lengths:
        part = items.where(F.col("fits") == n)
        known.append(every_window(part.select("item", "words"), [n]))
        asked.append(with_prints(part, [n]).select(F.explode_outer("prints").alias("print")))
    known = settle(reduce(DataFrame.union, known).groupBy("length", "window").agg(F.collect_set("item").alias("found")))
    asked = settle(reduce(DataFrame.union, asked).where("print IS NOT NULL").distinct().withColumn("hit", F.lit(True)))
    # The first print of each row stands for the row, so that equal rows stay countable.
    prints = with_prints(texts, lengths).select("doc_id", "digest", F.size("words").alias("n_words"), F.posexplode_outer("prints").alias("nth", "print"))
    seen = settle(prints.join(small(asked), "print", "left").groupBy("doc_id", "digest", "n_words").agg(
        F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, 1).otherwise(0)).alias("rows"), F.coalesce(F.max("hit"), F.lit(False)).alias("hit")))
    suspects = settle(seen.where("hit").select(F.col("doc_id").alias("id"), F.col("digest").alias("sum")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("sum"))
    hits = every_window(texts.join(small(suspects), same, "left_semi"), lengths).join(small(known), ["length", "window"])
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("at", "length")), lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1))))
    hits = hits.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("sum")).agg(
        F.size(covered).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))
    return seen.join(hits, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents, all columns, without those that repeat a window of the benchmark. Documents without an id
    stay unless one of them is contaminated."""
    found = settle(find_contamination(documents, benchmark, id_col, **options).where("contaminated").select(F.col("doc_id").alias("__found")).distinct())
    return documents.join(small(found), F.col(id_col).eqNullSafe(F.col("__found")), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
