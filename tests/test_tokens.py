"""Token rules of the word jobs: split on U+0020 only, classic empty-token behaviour."""

from pyspark.sql import functions as F

from tallystream.functions.tokens import split_tokens
from tallystream.plans.words import count_words


LINES = ["a b a", "a  b", " a", "a ", "", "  ", "a\tb", "x,y A"]
TOKENS = [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x,y", "A"]]
COUNTS = {("a", 5), ("b", 2), ("", 3), ("a\tb", 1), ("x,y", 1), ("A", 1)}


def test_tokens_follow_classic_split(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "i int, value string")
    got = [r["t"] for r in df.orderBy("i").select(split_tokens(F.col("value")).alias("t")).collect()]
    assert got == TOKENS


def test_other_white_space_stays_inside_tokens(spark):
    lines = ["a b c", "a\r", "  a  b  ", "Word word", "café café"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = [r["t"] for r in df.orderBy("i").select(split_tokens(F.col("value")).alias("t")).collect()]
    assert got == [["a b", "c"], ["a\r"], ["", "", "a", "", "b"], ["Word", "word"],
                   ["café", "café"]]


def test_word_counts(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    assert {(r["word"], r["cnt"]) for r in count_words(df).collect()} == COUNTS


def test_joining_tokens_gives_line_without_trailing_spaces(spark):
    lines = ["a b ", " x  y", "", "q"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select("value", F.array_join(split_tokens(F.col("value")), " ").alias("j")).collect()
    for r in rows:
        assert r["j"] == r["value"].rstrip(" ")
