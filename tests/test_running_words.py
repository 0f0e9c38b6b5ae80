"""Running word totals where every file lands at the same moment."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tallystream.functions.tokens import explode_tokens, split_tokens
from tallystream.plans import words

LANDED = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_files_landing_together_split_a_frequent_word(spark, tmp_path):
    lines = [(f"f{f}", n, " ".join(["the"] * (1 + n % 4) + [f"w{n % 7}"]), LANDED)
             for f in range(3) for n in range(1, 61)]
    table = spark.createDataFrame(lines, "file_path string, line_no int, value string, landed_at timestamp")
    table.write.parquet(str(tmp_path / "text_lines.parquet"))

    seen, want = Counter(), set()
    for path, number, value, _ in lines:
        for position, word in enumerate(value.split(" "), 1):
            seen[word] += 1
            want.add((path, number, position, word, seen[word]))
    assert {tuple(r) for r in words.running_word_count(spark, str(tmp_path), rows_per_bucket=20).collect()} == want

    size = F.size(split_tokens("value")).cast("long")
    bucket = words.token_bucket(table, size, size * size, 20)
    tokens = table.select("*", explode_tokens("value"))
    assert tokens.groupBy("word", bucket.alias("bucket")).count().agg(F.max("count")).first()[0] <= 20
