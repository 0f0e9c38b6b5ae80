"""Word jobs over landed text lines (``text_lines``: file_path, line_no, value, landed_at).

Tokens split on U+0020 only, with the classic empty-token rules (see
:mod:`tallystream.functions.tokens`). No case folding, trimming or Unicode normalisation.
Lines of a file that landed twice count twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import explode_tokens, split_tokens
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width, floor_bucket, running_count
from ..sinks.files import read_csv, write_csv, write_tap
from ..sources.lines import TEXT_LINE_SCHEMA, read_text_files
from ..sources.tables import read_table

# Arrival order of tokens: file landing time, file, line, position in the line.
TOKEN_ARRIVAL_ORDER = ["landed_at", "file_path", "line_no", "token_pos"]


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed text lines of ``folder``."""
    return read_table(spark, folder, "text_lines", TEXT_LINE_SCHEMA)


def count_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(word, cnt) over every token of every line. Partial aggregation combines frequent
    words inside each task before the shuffle."""
    tokens = lines.select(F.explode(split_tokens(F.col(value_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Batch word count: one row per distinct token with its number of occurrences."""
    return count_words(text_lines(spark, folder))


def word_count_files(spark: SparkSession, input_path: str, output_path: str,
                     printed_path: str | None = None) -> DataFrame:
    """The batch word count job over text files: reads every line under ``input_path``,
    writes ``word,cnt`` CSV to ``output_path`` (refusing an existing folder) and, with
    ``printed_path``, the printed ``(word,cnt)`` lines as text. Returns the counts.

    The counts (one row per distinct word) are kept for the two writes instead of being
    computed twice.
    """
    counts = count_words(read_text_files(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(counts, output_path)
        if printed_path:
            write_tap(counts, None, ["word", "cnt"], printed_path)
    finally:
        counts.unpersist()
    return read_csv(spark, output_path, "word string, cnt long")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its tokens, in order."""
    lines = text_lines(spark, folder)
    return lines.select("file_path", "line_no", split_tokens(F.col("value")).alias("tokens"))


def token_bucket(rows: DataFrame, tokens: Column, squares: Column, rows_per_bucket: int) -> Column:
    """A bucket column along token arrival order, with about ``rows_per_bucket`` tokens a bucket.

    ``tokens`` is the number of tokens a row stands for; ``squares`` adds up to the squared token count
    of each line. Buckets are ranges of landing time. Where files that landed together overfill
    a range, they are blocks of lines of a file instead, sized for the line that a token is typically in.
    """
    landed_ms = F.unix_millis("landed_at")
    by_time = floor_bucket(landed_ms, bucket_width(rows, landed_ms, rows_per_bucket, weight=tokens))
    fullest = (rows.groupBy(by_time).agg(F.sum(tokens).alias("n"), F.sum(squares).alias("squares"))
               .agg(F.max("n").alias("fullest"), (F.sum("squares") / F.sum("n")).alias("line")).first())
    if (fullest["fullest"] or 0) <= 2 * rows_per_bucket:
        return by_time
    lines = max(1, int(rows_per_bucket / fullest["line"]))
    return F.struct("landed_at", "file_path", F.floor(F.col("line_no") / lines).alias("block"))


def running_word_count(spark: SparkSession, folder: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """At every token occurrence, the word's running total so far in arrival order. A frequent
    word is spread over the buckets of :func:`token_bucket`, whatever the landing times."""
    lines = text_lines(spark, folder)
    size = F.size(split_tokens(F.col("value"))).cast("long")
    bucket = token_bucket(lines, size, size * size, rows_per_bucket)
    tokens = lines.select("file_path", "line_no", "landed_at", explode_tokens(F.col("value")))
    tokens = tokens.withColumn("token_pos", (F.col("token_pos") + 1).cast("int"))
    # Tokens are cheap to produce again from the lines, so the per-bucket totals are counted
    # from a second, partially aggregated pass instead of re-sorting the shuffled tokens.
    ranked = running_count(tokens, ["word"], TOKEN_ARRIVAL_ORDER, bucket, out="running_cnt", recount_input=True)
    return ranked.select("file_path", "line_no", "token_pos", "word", "running_cnt")


def landed_file_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with the first file of exactly the same content, so that counts can leave out files that
    landed again under another path. A file without copies is its own original.

    A file's content is told by 240 bits that add up over its lines, in any order: no task sees a whole file.
    """
    digest = F.sha2(F.concat(F.col("line_no").cast("string"), F.lit(":"), F.col("value")), 256)
    lines = text_lines(spark, folder).select("file_path", "landed_at", digest.alias("digest"))
    parts = [F.bit_xor(F.conv(F.substring("digest", at, 15), 16, 10).cast("long")).alias(f"part_{at}") for at in (1, 16, 31, 46)]
    files = lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"), *parts)
    content = ["lines", "part_1", "part_16", "part_31", "part_46"]
    originals = files.groupBy(*content).agg(F.min_by("file_path", F.struct("landed_at", "file_path")).alias("original_path"))
    return files.join(originals, content).select("file_path", "original_path", "lines")
