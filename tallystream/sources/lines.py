"""Line sources: landed text files and socket lines, as batch or stream.

Streams read files arriving in a folder (``maxFilesPerTrigger`` bounds a micro-batch), which
replays and scales where a single socket does not. Spark's built-in ``socket`` source gives
the same ``value`` column for quick local trials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

KEYED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as lines: file_path, value, landed_at (the file's modification
    time). Lines end at line feeds only, so a carriage return before one stays in the line.
    Files are split across tasks by Spark as usual."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), "value",
                    F.col("_metadata.file_modification_time").alias("landed_at")))


def stream_text_files(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the lines of plain text files arriving in ``path``, with their numbers from 1.

    Lines end at line feeds only; the last one may lack its line feed. A file is read as a whole to
    number its lines, so land files well below 2 GB; :func:`stream_text_blocks` takes files of any size."""
    files = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.regexp_replace("value", r"\n\z", "").alias("text"), "value"))
    lines = files.where(F.col("value") != "").select(
        "file_path", "landed_at", F.posexplode(F.split("text", "\n")).alias("at", "value"))
    return lines.select("file_path", (F.col("at") + 1).alias("line_no"), "value", "landed_at")


def stream_text_blocks(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the lines of plain text files of any size arriving in ``path``: Spark splits large files over tasks.

    ``block_start`` is where the task's part of the file begins. :func:`numbered_lines` turns it into line numbers
    inside ``foreachBatch``."""
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"),
                    "value", F.col("_metadata.file_modification_time").alias("landed_at")))


def numbered_lines(writer: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for :func:`stream_text_blocks` that hands ``writer`` the lines with their numbers from 1,
    in the columns of ``TEXT_LINE_SCHEMA`` (``line_no`` as a long).

    A task's rows are in file order, so a line's number is its place in its block plus the lines of the
    file's earlier blocks. Only counts per block are shuffled, not lines."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("at", F.monotonically_increasing_id())
        earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (rows.groupBy("file_path", "block_start").agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
                  .select("file_path", "block_start", "first_at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before")))
        numbered = rows.join(blocks, ["file_path", "block_start"])
        line_no = F.col("lines_before") + F.col("at") - F.col("first_at") + 1
        writer(numbered.select("file_path", line_no.alias("line_no"), "value", "landed_at"), batch_id)
    return write


def stream_landed_rows(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed rows (Parquet files with ``schema``) arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket (no replay; for local trials)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
