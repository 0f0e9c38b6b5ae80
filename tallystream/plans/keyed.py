"""Jobs over socket lines ``"<key> <epoch_ms>"`` (``keyed_lines``: line_id, received_at,
value). ``line_id`` is the arrival order. Keys are exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyed_line import decode_keyed_lines as _decode, tap_line
from ..operators.lateness import late_rows
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket
from ..operators.windows import session_windows, sliding, tumbling
from ..sources.lines import KEYED_LINE_SCHEMA
from ..sources.tables import read_table


def keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The socket lines of ``folder``."""
    return read_table(spark, folder, "keyed_lines", KEYED_LINE_SCHEMA)


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as (line_id, key, ts, n)."""
    return _decode(lines.select("line_id", "value"), keep=["line_id"]) \
        .where(F.col("valid")).select("line_id", "key", "ts", "n")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, with line_id and the raw value."""
    return _decode(lines.select("line_id", "value"), keep=["line_id", "value"]) \
        .where(~F.col("valid")).select("line_id", "value")


def decode_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid socket lines decoded to key, event time and a count of one."""
    return decoded_lines(keyed_lines(spark, folder))


def detail_tap_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``detail> (key,ts,1)`` tap text of every valid line."""
    rows = decoded_lines(keyed_lines(spark, folder))
    return rows.select("line_id", tap_line("detail", F.col("key"), F.col("ts"), F.col("n")).alias("tap_line"))


def keyed_tumbling_sum(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Per key, rows in event-time tumbling windows, carrying the first-arrived row's time."""
    rows = decoded_lines(keyed_lines(spark, folder))
    return tumbling(rows, ["key"], "ts", size_ms, [F.sum("n").cast("long").alias("cnt")],
                    first_col="ts", arrival="line_id")


# Labels under which the tumbling results are printed: the window tuples, and the bare counts.
TUMBLING_LABELS = {"windows": "sumtotal", "counts": "sum"}


def keyed_tumbling_tap_lines(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Printed lines of the tumbling job: each window tuple under ``sumtotal`` and, separately,
    each window's bare count under ``sum``."""
    windows = keyed_tumbling_sum(spark, folder, size_ms)
    tuples = windows.select(tap_line(TUMBLING_LABELS["windows"], *[F.col(c) for c in windows.columns]).alias("line"))
    counts = windows.select(tap_line(TUMBLING_LABELS["counts"], F.col("cnt")).alias("line"))
    return tuples.unionByName(counts)


def keyed_sliding_sum(spark: SparkSession, folder: str, size_ms: int = 5_000,
                      slide_ms: int = 1_000) -> DataFrame:
    """Per key, rows in event-time sliding windows, carrying the first-arrived row's time."""
    rows = decoded_lines(keyed_lines(spark, folder))
    return sliding(rows, ["key"], "ts", size_ms, slide_ms, [F.sum("n").cast("long").alias("cnt")],
                   first_col="ts", arrival="line_id")


def keyed_session_sum(spark: SparkSession, folder: str, gap_ms: int = 5_000,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, event-time sessions closed by a gap of more than ``gap_ms``."""
    rows = decoded_lines(keyed_lines(spark, folder))
    return session_windows(rows, ["key"], "ts", gap_ms, arrival="line_id", count_col="n",
                           first_col="ts", rows_per_bucket=rows_per_bucket)


def late_rows_dropped(spark: SparkSession, folder: str, size_ms: int = 5_000, delay_ms: int = 0,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Lines a zero-delay watermark drops from tumbling windows, judged in arrival order."""
    rows = decoded_lines(keyed_lines(spark, folder))
    width = bucket_width(rows, F.col("line_id"), rows_per_bucket)
    dropped = late_rows(rows, ["line_id"], floor_bucket(F.col("line_id"), width), "ts",
                        size_ms=size_ms, delay_ms=delay_ms)
    return dropped.select("line_id", "key", "ts", "watermark_ms", "window_end_ms")


def keyed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Socket lines that do not decode, with line_id and the raw value, for inspection."""
    return rejected_lines(keyed_lines(spark, folder))
