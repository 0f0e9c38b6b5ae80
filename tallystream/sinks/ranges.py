"""Which stretches of a numbered history a batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1_000_000


def touched_ranges(df: DataFrame, groups: list[str], number: str, block: int = BLOCK) -> list[tuple[dict, int, int]]:
    """Per group (such as a topic partition), ranges of ``number`` that cover all rows of ``df``.

    Rows are summed up by blocks of numbers, and adjacent blocks make one range. One old copy in a
    batch of new records so adds its own small range, instead of stretching one over the history.
    """
    at = F.floor(F.col(number) / block).alias("__block")
    rows = df.groupBy(*groups, at).agg(F.min(number).alias("__lo"), F.max(number).alias("__hi")).collect()
    ranges: list[tuple[dict, int, int]] = []
    last_block = None
    for row in sorted(rows, key=lambda r: (*[r[g] for g in groups], r["__block"])):
        group = {g: row[g] for g in groups}
        if ranges and ranges[-1][0] == group and row["__block"] == last_block + 1:
            ranges[-1] = (group, ranges[-1][1], row["__hi"])
        else:
            ranges.append((group, row["__lo"], row["__hi"]))
        last_block = row["__block"]
    return ranges
