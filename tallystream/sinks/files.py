"""File sinks: CSV results, labelled tap lines, and replay-safe tables written per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keyed_line import tap_line


def write_csv(df: DataFrame, path: str) -> None:
    """Rows as CSV parts in ``path``: no header, fields quoted only where needed (an empty
    string is written as ``""``, a null as nothing), leading and trailing white space kept.
    Quotes inside a field are doubled, as CSV readers expect. Refuses to write into an existing path."""
    (df.write.mode("errorifexists").option("header", "false").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_csv(spark, path: str, schema: str):
    """Reads what :func:`write_csv` wrote: a quoted empty field is the empty string, not null,
    and quoted fields may hold line breaks. Only a field of exactly a blank between two U+0001 reads as null."""
    return (spark.read.schema(schema).option("nullValue", "\u0001 \u0001").option("multiLine", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def tap(df: DataFrame, label: str | None, cols: list[str | Column]) -> DataFrame:
    """The rows as printed tap lines ``label> (c1,c2,...)`` in a ``line`` column."""
    return df.select(tap_line(label, *[F.col(c) if isinstance(c, str) else c for c in cols]).alias("line"))


def write_tap(df: DataFrame, label: str | None, cols: list[str | Column], path: str) -> None:
    """Batch tap: the labelled lines as text files in ``path`` (appending)."""
    tap(df, label, cols).write.mode("append").text(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch under ``path/batch_id=<id>``, replacing only that folder, so a
    replayed batch (after a failure) overwrites its own output instead of adding to it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").format(fmt).save(path))
