"""Keyed state for per-record outputs in a stream.

Update output mode gives one row per changed key per micro-batch, but the running count and
the count window emit a row per record (or per ``slide`` records). These functions keep the
per-key state with ``applyInPandasWithState``: the running count keeps one number per key; the
count window keeps the ordinal and the last ``size - 1`` values of each key. Within a
micro-batch a key's rows are sorted by the arrival-order columns; across micro-batches the
source supplies the order (offsets within a partition, files in landing order).

A key's rows of one micro-batch are handled by one task, so the micro-batch size (the
source's ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``) bounds that work for hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _sorted_chunk(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frame = pd.concat(list(chunks), ignore_index=True)
    return frame.sort_values(order, kind="stable", ignore_index=True)


def running_count_stream(stream: DataFrame, key: str, order: list[str], carry: list[str],
                         out: str = "cnt") -> DataFrame:
    """Per record: its key's running count in arrival order, continued across micro-batches
    and restarts from the state store. Output columns: ``key``, ``carry`` columns, ``out``."""
    fields = {f.name: f for f in stream.schema.fields}
    out_schema = T.StructType([fields[key], *[fields[c] for c in carry], T.StructField(out, T.LongType())])
    state_schema = T.StructType([T.StructField("count", T.LongType())])

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = _sorted_chunk(chunks, order)
        before = state.get[0] if state.exists else 0
        counts = before + pd.Series(range(1, len(frame) + 1), dtype="int64")
        state.update((int(counts.iloc[-1]),))
        result = frame[[key, *carry]].copy()
        result[out] = counts.values
        yield result

    return (stream.groupBy(key)
            .applyInPandasWithState(step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout))


def count_window_stream(stream: DataFrame, key: str, order: list[str], size: int, slide: int,
                        value: str | None = None, ordinal: str = "ordinal",
                        total: str = "total") -> DataFrame:
    """Per key, at every ``slide``-th record: the sum of ``value`` (1 when None) over the key's
    last ``size`` records. The state keeps the key's ordinal and last ``size - 1`` values, so
    it is O(size) per key whatever the stream's length."""
    fields = {f.name: f for f in stream.schema.fields}
    out_schema = T.StructType([fields[key], T.StructField(ordinal, T.LongType()),
                               T.StructField(total, T.LongType())])
    state_schema = T.StructType([T.StructField("ordinal", T.LongType()),
                                 T.StructField("tail", T.ArrayType(T.LongType()))])

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = _sorted_chunk(chunks, order)
        seen, tail = (int(state.get[0]), list(state.get[1] or [])) if state.exists else (0, [])
        n = len(frame)
        weights = frame[value].to_numpy(dtype="int64") if value else np.ones(n, dtype="int64")
        values = np.concatenate([np.asarray(tail, dtype="int64"), weights])
        csum = np.concatenate([[0], np.cumsum(values)])
        ordinals = seen + np.arange(1, n + 1, dtype="int64")
        ends = len(tail) + np.arange(1, n + 1)
        totals = csum[ends] - csum[np.maximum(0, ends - size)]
        fire = ordinals % slide == 0
        keep = values[max(0, len(values) - (size - 1)):] if size > 1 else values[:0]
        state.update((seen + n, [int(v) for v in keep]))
        yield pd.DataFrame({key: [keys[0]] * int(fire.sum()), ordinal: ordinals[fire],
                            total: totals[fire].astype("int64")})

    return (stream.groupBy(key)
            .applyInPandasWithState(step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout))
