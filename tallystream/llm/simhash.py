"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints within the radius are
found by comparing blocks of them bit by bit: a block is stored as 64 vertical bit planes, so that one
machine word holds the same bit of 64 fingerprints, and their distances to a fingerprint grow
together in carry-save counters. Words whose 64 distances are all beyond the radius are dropped early.

Which fingerprints meet in a block: if two differ in at most r bits and the bits are cut into r + 1
runs, they agree on a whole run. Buckets that share a run and are still large are cut again by runs of
their remaining bits, and so on; after the last cut too few bits remain for a bucket to be large.
So no pair is lost, no bucket is unbounded, and a group of copies is one fingerprint to begin with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.shared import connected_components, local_roots, settle, slices
from tallystream.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints that one bucket may hold before it is cut again.
BUCKET_ROWS = 4096
#: Fingerprint-word comparisons that are held in memory at once.
COMPARED_AT_ONCE = 1 << 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOTS = np.arange(8, dtype=np.int64) * 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(body: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned number: a bit is 1 if it is set in over half of the
    shingles' hashes. A text of fewer words is one shingle; a text without words gives 0."""
    found = (body or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[min(words, len(found)) - 1:].tolist())], np.uint64)
    each = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOTS).ravel(), minlength=2048)
    ones = each.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id`` and its fingerprint ``bits`` as a signed long."""
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("body"))
    schema = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType), T.StructField("bits", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(x.as_py(), words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return source.mapInArrow(run, schema)


def near_links(values: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of each bucket that differ in at most ``radius`` bits, directly
    or through others. ``values`` holds the buckets one after another, ``sizes`` their lengths."""
    words = -(-sizes // 64)
    first_value, first_word = np.cumsum(sizes) - sizes, np.cumsum(words) - words
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    lane = 64 * first_word[bucket] + np.arange(len(values)) - first_value[bucket]
    stored = np.zeros(64 * words.sum(), np.uint64)
    stored[lane] = values
    used = np.zeros(len(stored), np.uint8)
    used[lane] = 1
    pack = lambda bits: np.packbits(bits, bitorder="little").view(np.uint64)
    planes = [pack(((stored >> np.uint64(b)) & np.uint64(1)).astype(np.uint8)) for b in range(64)]
    filled = pack(used)
    value_at = np.zeros(len(stored), np.int64)
    value_at[lane] = np.arange(len(values))
    for start, end in slices(words[bucket], COMPARED_AT_ONCE):
        each = words[bucket[start:end]]
        row = np.repeat(np.arange(start, end), each)
        word = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + first_word[bucket[row]]
        row, word, near = _within(values, planes, row, word, radius)
        near &= filled[word]
        some = near != 0
        at, bit = np.nonzero(np.unpackbits(near[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = row[some][at], value_at[64 * word[some][at] + bit]
        nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
        root = local_roots(ends[:len(left)], ends[len(left):], len(nodes))
        moved = root != np.arange(len(nodes))
        yield values[nodes[moved]], values[nodes[root[moved]]]


def _within(values, planes, row, word, radius):
    """The comparisons (row, word) in which some of the word's 64 fingerprints are within the radius
    of the row's, and which ones are, as bits. The counters start so high that they overflow at
    radius + 1."""
    depth = max(1, int(radius).bit_length())
    ahead = 2 ** depth - 1 - radius
    count = [np.full(len(row), _ALL if ahead >> k & 1 else 0, np.uint64) for k in range(depth)]
    beyond = np.zeros(len(row), np.uint64)
    for b in range(64):
        carry = planes[b][word] ^ (np.uint64(0) - ((values[row] >> np.uint64(b)) & np.uint64(1)))
        for k in range(depth):
            count[k], carry = count[k] ^ carry, count[k] & carry
        beyond |= carry
        if b % 8 == 7:
            live = beyond != _ALL
            if not live.all():
                row, word, beyond, count = row[live], word[live], beyond[live], [x[live] for x in count]
    return row, word, ~beyond


def cut_masks(mask: int, runs: int) -> list[int]:
    """``mask`` with one of the ``runs`` equal runs of its unset bits added, for each run."""
    free = [b for b in range(64) if not mask >> b & 1]
    edges = [len(free) * i // runs for i in range(runs + 1)]
    return [mask | sum(1 << b for b in free[x:y]) for x, y in zip(edges, edges[1:])]


def fingerprint_links(bits: DataFrame, radius: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``-``b`` that join all distinct fingerprints ``bits`` within ``radius`` of each other."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, sizes = lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy()).astype(np.int64)
            for x, y in slices(sizes, 1 << 16):
                begin = int(sizes[:x].sum())
                for a, b in near_links(values[begin:begin + int(sizes[x:y].sum())], sizes[x:y], radius):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    spark, found, masks, rows = bits.sparkSession, None, [0], bits.select("bits").withColumn("mask", F.lit(0).cast("long"))
    while True:
        cuts = [(signed(m), signed(c)) for m in masks for c in cut_masks(m, radius + 1)]
        rows = rows.join(F.broadcast(spark.createDataFrame(cuts, "mask long, cut long")), "mask").select(
            "bits", F.col("cut").alias("mask"), F.col("bits").bitwiseAND(F.col("cut")).alias("part"))
        sizes = settle(rows.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"))
        met = rows.join(sizes, ["mask", "part"])
        links = (met.where(F.col("n") <= bucket_rows).groupBy("mask", "part").agg(F.collect_list("bits").alias("all"))
                 .select("all").mapInArrow(compare, "a long, b long"))
        found = links if found is None else found.union(links)
        if sizes.where(F.col("n") > bucket_rows).isEmpty():
            return found
        masks = sorted({c % (1 << 64) for _, c in cuts})
        rows = met.where(F.col("n") > bucket_rows).select("bits", "mask").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most ``radius`` differing bits reach.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows each
    get a row. A null id never names a component unless all its documents lack one. Other columns of
    the input, whatever their names, are ignored; an empty table gives an empty result.
    """
    marked = settle(fingerprints(documents, id_col, text_col, words))
    first = settle(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(first, radius)).withColumnRenamed("node", "bits")
    rooted = first.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The documents, all columns, without near-duplicates: of each component the document with the
    smallest id stays. Rows that share id and text count as one. Where a whole component lacks ids, so that none can be
    chosen, the documents without an id stay."""
    groups = near_duplicates(documents, id_col, text_col, words, radius)
    # The same plain keys for the join and for dropping repeats, so that texts are shuffled once.
    keys = lambda column: [F.coalesce(F.col(column).cast("string"), F.lit("")).alias("__id"), F.col(column).isNull().alias("__none")]
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(*keys("doc_id")).distinct()
    return (documents.select("*", *keys(id_col), F.xxhash64(text_col).alias("__digest")).join(kept, ["__id", "__none"], "left_semi")
            .dropDuplicates(["__id", "__none", "__digest"]).select(*documents.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
