"""Keyed state processors: running folds, and windows on the clock that close and forget.

They need the RocksDB state store, which :func:`tallystream.session.build_session` sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

#: Groups that the records of one window and key are dealt to, so that a frequent key keeps several tasks busy.
SPREAD = 16


class RunningFold(StatefulProcessor):
    """Keeps one folded record per key and emits it at every record."""

    def __init__(self, fold: Callable[[Row, Row], Row], order: list[str], at: dict[str, str], schema: T.StructType):
        self.fold, self.order, self.at, self.schema = fold, order, at, schema

    def init(self, handle) -> None:
        self.kept = handle.getValueState("kept", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        names = self.schema.names
        kept = Row(**dict(zip(names, self.kept.get()))) if self.kept.exists() else None
        for row in sorted(rows, key=lambda r: [r[c] for c in self.order]):
            kept = row if kept is None else self.fold(kept, row)
            yield Row(**{name: row[source] for name, source in self.at.items()}, **{name: kept[name] for name in names})
        self.kept.update(tuple(kept[name] for name in names))

    def close(self) -> None:
        pass


def running_reduce_stream(stream: DataFrame, key: str, order: list[str], fold: Callable[[Row, Row], Row],
                          columns: list[str], at: dict[str, str]) -> DataFrame:
    """Per record: its key's records so far, folded one by one in ``order``. The first is kept as it is;
    ``fold(kept, record)`` gives what is kept after each later one. The fold goes on across micro-batches and restarts.

    Output: the ``columns`` of the kept record, and for each name in ``at`` that column of the record which caused the
    row. ``fold`` may use the kept record's ``columns`` only. A key's records of one micro-batch are sorted in one
    task, so the source's limit on a micro-batch bounds them.
    """
    fields = {f.name: f for f in stream.schema.fields}
    kept = T.StructType([fields[c] for c in columns])
    schema = T.StructType([T.StructField(name, fields[source].dataType) for name, source in at.items()] + kept.fields)
    return stream.groupBy(key).transformWithState(RunningFold(fold, order, at, kept), schema, "append", "None")


class ClosingWindow(StatefulProcessor):
    """Counts the records of one window. When the clock closes it, the count is emitted and the state dropped."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.count.get()[0] if self.count.exists() else 0
        if not before:
            self.handle.registerTimer(max(key[2] + self.wait_ms, timerValues.getCurrentProcessingTimeInMs() + 1))
        self.count.update((before + sum(1 for _ in rows),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield Row(key=key[0], window_start_ms=key[1], window_end_ms=key[2], cnt=self.count.get()[0])
        self.count.clear()

    def close(self) -> None:
        pass


def clock_window_counts(stream: DataFrame, key: str, time: str, size: str, slide: str, unique: list[str], wait_ms: int = 0,
                        spread: int = SPREAD) -> DataFrame:
    """Records per ``key`` and sliding window of ``time``, emitted ``wait_ms`` after the processing clock has passed the
    window's end: ``key``, ``window_start_ms``, ``window_end_ms`` and ``cnt``.

    The rows of a window add up to its count. Usually there are several, since its records are dealt to up to ``spread``
    groups by their ``unique`` columns. Records that come after their window has closed open it again and make another
    row, so none is lost and only open windows take up state.
    """
    part = F.pmod(F.xxhash64(*unique), F.lit(spread)).alias("part")
    rows = stream.select(F.col(key).alias("key"), F.window(time, size, slide).alias("w"), part).select(
        "key", F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"), "part")
    schema = T.StructType([rows.schema["key"], *[T.StructField(n, T.LongType()) for n in ("window_start_ms", "window_end_ms", "cnt")]])
    counted = rows.groupBy("key", "window_start_ms", "window_end_ms", "part").transformWithState(ClosingWindow(wait_ms), schema, "append", "ProcessingTime")
    return counted.withColumnRenamed("key", key)
