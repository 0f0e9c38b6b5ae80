"""Marked stretches of text, as the detectors of personal data and secrets report them."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: kind, start and end (exclusive) in code points
Span = tuple[str, int, int]


def covers(spans: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of text shares a character with any of the spans."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return lambda start, end: (i := bisect_left(starts, end)) > 0 and ends[i - 1] > start


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_table(documents: DataFrame, id_col: str, text_col: str, counted: tuple[str, ...],
               find: Callable[[str], tuple[list[Span], list[Span]]]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_<kind>`` for each counted kind, ``base_sha256`` of its base
    spans and ``spans``, all spans. ``find`` gives a text's base spans and all its spans, in order."""
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", *(f"n_{kind}" for kind in counted), "base_sha256", "spans"]
    kinds = [source.schema["doc_id"].dataType, *[T.LongType()] * len(counted), T.StringType(), T.StringType()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in counted]
            columns.append(pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string()))
            columns.append(pa.array([joined(every) for _, every in found], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return source.mapInArrow(run, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)]))
