"""Token files in training order, for readers that only read on.

Texts are tokenized and packed into sequences of equal length. A keyed permutation gives every sequence a
place in a shuffled order before any of them is moved: a Feistel network over slightly more places than
needed, walked on until it lands inside. The order is cut into ranges, and each range is written as one file
of fixed-size records. A reader that has stopped after n sequences goes on at record n, which the sizes of
the files alone locate.

A record is the id of the document that its first token comes from and the token's place in it (both 64-bit),
the tokens (16-bit), all little-endian, and a line feed.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.shared import shared_folder
from tallystream.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Bytes of text that go into one file: this many at least, more for large inputs, but no more than a reader can load whole.
SHARD_TEXT_BYTES, LARGEST_SHARD_TEXT_BYTES, SHARDS = 16 << 20, 4 << 30, 4096
#: The vocabulary's split pattern and its token between documents.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Places for sequences: so many tasks times so many sequences from each.
TASKS, SEQUENCES_PER_TASK = 10 ** 6, 10 ** 9
PLACES = TASKS * SEQUENCES_PER_TASK
KEY = 20_250_101

_HALF = np.uint64((PLACES.bit_length() + 1) // 2)
_LOW = np.uint64((1 << int(_HALF)) - 1)
_NO_ID = -(1 << 63)
#: White space is encoded in stretches of this length; the tokenizer's pattern cannot take a million blanks at once.
_BLANKS = 4096
_LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{_BLANKS},}}")


def _feistel(x: np.ndarray, key: int) -> np.ndarray:
    left, right = x >> _HALF, x & _LOW
    for turn in range(4):
        mixed = (right + np.uint64(key % (1 << 32) * 4 + turn)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & _LOW)
    return left << _HALF | right


def shuffled_places(places: np.ndarray, key: int = KEY) -> np.ndarray:
    """A permutation of the numbers below ``PLACES``."""
    found = _feistel(places.astype(np.uint64), key)
    while (outside := found >= PLACES).any():
        found[outside] = _feistel(found[outside], key)
    return found.astype(np.int64)


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` rank file."""
    with open(path, "rb") as file:
        return _encoding(file.read())


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's tokens. Very long white space is cut into stretches, which decode to the same text."""
    cuts = [0, *(at for run in _LONG_BLANKS.finditer(text) for at in range(run.start() + _BLANKS, run.end() + 1, _BLANKS)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


def packed_sequences(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     tokens: int = SEQUENCE_TOKENS, key: int = KEY) -> DataFrame:
    """Rows ``place`` in the shuffled order and ``record``. Each document ends with one end-of-text token; the
    last sequence of a task is filled up with more of them."""
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    record = np.dtype([("doc", "<i8"), ("at", "<i8"), ("tokens", "<u2", tokens)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, done = _encoding(ranks.value), TaskContext.get().partitionId(), 0
        rest, owner, offset = [np.zeros(0, "<u2")], [np.zeros(0, "<i8")], [np.zeros(0, "<i8")]

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal done
            ids, docs, at = map(np.concatenate, (rest, owner, offset))
            if last and len(ids) % tokens:
                ids = np.concatenate([ids, np.full(-len(ids) % tokens, END_OF_TEXT, "<u2")])
            n = len(ids) // tokens
            if n:
                made = np.zeros(n, record)
                made["tokens"], made["doc"], made["at"] = ids[:n * tokens].reshape(n, tokens), docs[:n * tokens:tokens], at[:n * tokens:tokens]
                places = shuffled_places(task * SEQUENCES_PER_TASK + np.arange(done, done + n), key)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array([x.tobytes() for x in made], pa.binary())], ["place", "record"])
            done += n
            rest[:], owner[:], offset[:] = [ids[n * tokens:]], [docs[n * tokens:]], [at[n * tokens:]]

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(encoding, text.as_py() or "").astype("<u2"), np.uint16(END_OF_TEXT))
                rest.append(ids)
                owner.append(np.full(len(ids), _NO_ID if doc_id.as_py() is None else doc_id.as_py(), "<i8"))
                offset.append(np.arange(len(ids), dtype="<i8"))
                held += len(ids)
                if held >= 1 << 19:
                    yield from cut(False)
                    held = 0
        yield from cut(True)

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, "place long, record binary")


def write_shards(documents: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 tokens: int = SEQUENCE_TOKENS, key: int = KEY, shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Writes all documents as token files in a new folder ``path``.

    Null and empty texts become a single end-of-text token. Repeated rows are written each time. Ids must be
    whole numbers or null. Other columns, whatever their names, are ignored; an empty table gives no files.
    The same files read in the same splits give the same order.
    """
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-size // max(shard_text_bytes, min(LARGEST_SHARD_TEXT_BYTES, size // SHARDS))))
    ranged = packed_sequences(documents, vocabulary, id_col, text_col, tokens, key).withColumn(
        "shard", F.floor(F.col("place") / F.lit(PLACES / shards)).cast("int"))
    (ranged.repartitionById(shards, "shard").sortWithinPartitions("shard", "place")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(path))


def read_shards(spark: SparkSession, path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence: ``slot`` in the training order, ``shard``, ``doc_id`` and ``token_at`` of its first token, and
    ``tokens``, 16-bit little-endian."""
    record = np.dtype([("doc", "<i8"), ("at", "<i8"), ("tokens", "V", 2 * tokens), ("end", "V1")])
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
             .withColumn("shard", F.regexp_extract("path", r"shard=(\d+)", 1).cast("int")))
    # One small row per file goes to every executor, so that the files' contents need not move.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("shard", F.coalesce(F.sum("length").over(before) / record.itemsize, F.lit(0)).cast("long").alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, content in zip(*batch.columns):
                rows = np.frombuffer(content.as_buffer(), record)
                docs = pa.array(rows["doc"], mask=rows["doc"] == _NO_ID)
                for i in range(0, len(rows), 4096):
                    part = rows[i:i + 4096]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(start.as_py() + np.arange(i, i + len(part))), pa.array(np.full(len(part), shard.as_py(), np.int32)),
                         docs[i:i + 4096], pa.array(part["at"]), pa.array([x.tobytes() for x in part["tokens"]], pa.binary())],
                        ["slot", "shard", "doc_id", "token_at", "tokens"])

    return files.select("shard", "content").join(F.broadcast(first), "shard").select("shard", "first", "content").mapInArrow(
        unpack, "slot long, shard int, doc_id long, token_at long, tokens binary")


def shard_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents as token files in the session's shared folder, read back by slot. Without a path, the
    vocabulary is looked up in the folder that ``TOKENIZER_DIR`` names."""
    spark = documents.sparkSession
    path = f"{shared_folder(spark)}/token-shards-{uuid.uuid4().hex}"
    write_shards(documents, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_shards(spark, path)


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table as token files, one row per sequence."""
    return shard_documents(read_table(spark, folder, "documents"))
