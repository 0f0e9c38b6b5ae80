"""Removes long strings of bytes that occur more than once in a corpus.

Every suffix of every text is a candidate, as in a suffix array, and suffixes are told apart the way that
bucket-pointer refinement does it: the bucket of a string of 2n bytes is given by the buckets of its two
halves, so buckets for 1, 2, 4, ... 128 bytes follow from each other. A bucket's number is a hash of its
string, which makes it the same in every task without a common sort.

Only suffixes that can matter are refined. Each 200-byte string is represented by the smallest short string
inside it, its anchor, so equal strings have equal anchors. Anchors in a bucket of one are done. If the
stretch of text that an anchor stands for recurs as a whole, so does every string in it. Only the rest, at
the edges of repeats, is refined: first to slots of four neighbouring strings, told apart by the 197 bytes
that all four share, and where these recur with other bytes around them, to single 200-byte strings.

Buckets take many times the memory of their text, so long texts are worked through in overlapping pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.sources.tables import read_table

REPEAT_BYTES = 200
ANCHOR_BYTES = 64
SLOT_STRINGS = 4
#: Strings of a text whose buckets are held at once.
PIECE_STRINGS = 1 << 22

_ODD, _MORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket of two neighbouring strings from the buckets of each."""
    mixed = (left * _ODD) ^ (right + (left >> np.uint64(29)))
    mixed *= _MORE
    return mixed ^ (mixed >> np.uint64(32))


def _buckets(body: np.ndarray) -> dict[int, np.ndarray]:
    """Bucket numbers of all strings of 64 and of 128 bytes."""
    level, kept = (body.astype(np.uint64) + np.uint64(1)) * _MORE, {}
    for size in (1, 2, 4, 8, 16, 32, 64):
        level = _pair(level[:-size], level[size:])
        if 2 * size in (ANCHOR_BYTES, 128):
            kept[2 * size] = level
    return kept


def _string_buckets(level: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bucket numbers of the strings from ``start`` to ``end``, 128 to 384 bytes, from those of 128 bytes that
    cover them."""
    middle = (start + end - 128) // 2
    return _pair(_pair(level[start], level[middle]), level[end - 128] + (end - start).astype(np.uint64))


def _stretches(kept: dict[int, np.ndarray], starts: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the strings of ``length`` bytes at 0 to ``starts`` - 1: the anchors that represent them, each with the first
    string and the one after the last that it stands for."""
    grams, width = kept[ANCHOR_BYTES], length - ANCHOR_BYTES + 1
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:starts], low[width - size:width - size + starts])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.nonzero(np.diff(anchor))[0] + 1])
    return anchor[first], first, np.append(first[1:], starts)


def _bytes(body: bytes | None) -> np.ndarray:
    return np.frombuffer(body or b"", np.uint8)


def _slots(body: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``bucket``, ``inner`` and ``place`` of the slots in the given places of a text. Slots are counted from the anchor, so equal
    strings have the same turn in equal slots. ``bucket`` tells apart what a slot's strings share. ``inner`` holds the first and
    last turn in use (2 bits each) and, from the inside out, the bytes before (from bit 8) and after (from bit 32)
    that the strings of these turns cover."""
    offset, last = places & 255, SLOT_STRINGS - 1
    low = offset - (places >> 8 & 255) + 1
    many = offset // SLOT_STRINGS - low // SLOT_STRINGS + 1
    slot = (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low // SLOT_STRINGS, many)) * SLOT_STRINGS
    first, end = np.maximum(np.repeat(low, many) - slot, 0), np.minimum(np.repeat(offset, many) - slot, last)
    start = np.repeat((places >> 16) + offset, many) - slot
    bucket = _string_buckets(_buckets(body)[128], start, start + REPEAT_BYTES - last)
    inner, padded = first | end << 2, np.pad(body, last).astype(np.int64)
    for i in range(1, SLOT_STRINGS):
        inner |= np.where(i <= end, padded[last + start - i], 0) << 8 * i
        inner |= np.where(i <= last - first, padded[start + REPEAT_BYTES - 1 + i], 0) << 24 + 8 * i
    return bucket.view(np.int64), inner, start - end << 16 | end - first + 1 << 8


def _slot_strings(slots: DataFrame) -> DataFrame:
    """The single strings of slots, each with a bucket for its own bytes."""
    covered = [sum(255 << 8 * i for i in range(1, turn + 1)) + sum(255 << 24 + 8 * i for i in range(1, SLOT_STRINGS - turn)) for turn in range(SLOT_STRINGS)]
    end = F.shiftright("inner", 2).bitwiseAND(3)
    turns = slots.select("*", end.alias("end"), F.explode(F.sequence(F.col("inner").bitwiseAND(3), end)).alias("turn"))
    mask = F.element_at(F.array(*[F.lit(c).cast("long") for c in covered]), (F.col("turn") + 1).cast("int"))
    start = F.shiftright("place", 16) + F.col("end") - F.col("turn")
    return turns.select(F.xxhash64("bucket", "turn", F.col("inner").bitwiseAND(mask)).alias("bucket"), F.lit(0).cast("long").alias("inner"), "doc",
                        (start * 65536 + 256).alias("place"))


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes on sorted rows (``bucket``, ``inner``, ``doc``, ``place``) that share buckets with a neighbour. ``same`` says that a
    neighbour has the same inner bucket. ``other`` says that one has the same bucket but another inner one; at a
    partition's ends, where a neighbour may be in another task, it is true as well."""
    names = ["bucket", "inner", "doc", "place"]
    held, near, equal = None, True, False

    def flagged(rows, near, equal):
        same, other = equal[:-1] | equal[1:], (near & ~equal)[:-1] | (near & ~equal)[1:]
        some = same | other
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (*rows, same, other)], [*names, "same", "other"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(n).to_numpy() for n in names]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        nears = np.append(near, rows[0][1:] == rows[0][:-1])
        equals = np.append(equal, nears[1:] & (rows[1][1:] == rows[1][:-1]))
        yield flagged([x[:-1] for x in rows], nears, equals)
        held, near, equal = [x[-1:] for x in rows], nears[-1], equals[-1]
    if held is not None:
        yield flagged(held, np.array([near, True]), np.array([equal, False]))


def neighbours(rows: DataFrame) -> DataFrame:
    """See above. Ranges of the sorted rows are dealt out evenly, also where a bucket holds many of them."""
    order = ["bucket", "inner", "doc", "place"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _with_neighbours, "bucket long, inner long, doc long, place long, same boolean, other boolean")


def repeated_strings(texts: DataFrame, piece_strings: int = PIECE_STRINGS) -> DataFrame:
    """From ``doc`` and ``body``: rows with ``doc`` and ``places``, the 200-byte strings in it that also start elsewhere. A
    place holds the first string's start (from bit 16), the number of consecutive ones (8 bits) and the way from the
    start to their anchor (8 bits)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                body = _bytes(text.as_py())
                for start in range(0, len(body) - REPEAT_BYTES + 1, piece_strings):
                    piece = body[start:start + piece_strings + REPEAT_BYTES - 1]
                    kept = _buckets(piece)
                    anchor, first, end = _stretches(kept, len(piece) - REPEAT_BYTES + 1, REPEAT_BYTES)
                    whole = _string_buckets(kept[128], first, end + REPEAT_BYTES - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kept[ANCHOR_BYTES][anchor].view(np.int64)), pa.array(whole.view(np.int64)),
                         pa.array(np.full(len(first), doc.as_py())), pa.array(start + first << 16 | end - first << 8 | anchor - first)], ["bucket", "inner", "doc", "place"])

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, open_places in zip(*batch.columns):
                body, ordered = _bytes(text.as_py()), np.sort(np.asarray(open_places.values))
                for places in np.split(ordered, np.nonzero(np.diff((ordered >> 16) // piece_strings))[0] + 1):
                    base = (int(places[0]) >> 16) // piece_strings * piece_strings
                    bucket, inner, place = _slots(body[base:base + piece_strings + 2 * REPEAT_BYTES], places - (base << 16))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, inner, np.full(len(place), doc.as_py()), place + (base << 16))], ["bucket", "inner", "doc", "place"])

    rows = "bucket long, inner long, doc long, place long"
    found = settle(neighbours(texts.mapInArrow(anchors, rows)).groupBy("doc").agg(
        F.collect_list(F.when(F.col("same"), F.col("place"))).alias("places"), F.collect_list(F.when(F.col("other"), F.col("place"))).alias("open")))
    asked = texts.join(found.where(F.size("open") > 0).select("doc", "open"), "doc").select("doc", "body", "open")
    slot = settle(neighbours(asked.mapInArrow(slots, rows)))
    single = settle(neighbours(_slot_strings(slot.where("other"))).groupBy("doc").agg(
        F.collect_list(F.when(F.col("same"), F.col("place"))).alias("places"),
        F.collect_list(F.when(F.col("other"), F.struct("bucket", "place"))).alias("ends")))
    # With one inner bucket for all, "other" marks just the ends of partitions. An end may have its only equals
    # beyond the border, so ends are compared with each other, also those that have an equal on their own side.
    ends = single.select("doc", F.inline("ends"))
    met = ends.join(ends.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket").groupBy("doc").agg(F.collect_list("place").alias("places"))
    whole = slot.where("same").groupBy("doc").agg(F.collect_list("place").alias("places"))
    return found.select("doc", "places").union(whole).union(single.select("doc", "places")).union(met).groupBy("doc").agg(F.flatten(F.collect_list("places")).alias("places"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece_strings: int = PIECE_STRINGS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left over.

    A byte is removed if a 200-byte string that covers it also starts anywhere else, in the same document or
    another; strings never cross documents. Null texts count as empty, and shorter texts keep all their bytes.
    Repeated rows are copies of each other. Other columns of the input, whatever their names, are ignored; an
    empty table gives an empty result. Buckets are told apart by 64-bit numbers.
    """
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), body.alias("body"))
    places = repeated_strings(keyed.select("doc", "body"), piece_strings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("body"), batch.column("places")):
                text, at = text.as_py(), np.sort(np.asarray(found.values)) if found.is_valid else np.zeros(0, np.int64)
                first, end = at >> 16, np.maximum.accumulate((at >> 16) + (at >> 8 & 255) + REPEAT_BYTES - 1)
                apart = first[1:] > end[:-1]
                first, end = first[np.append(True, apart)[:len(at)]], end[np.append(apart, True)[:len(at)]]
                sizes.append(len(text))
                removed.append(int((end - first).sum()))
                spans.append(len(first))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.join(places, "doc", "left").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the whole ``documents`` table, as sizes and digests."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
