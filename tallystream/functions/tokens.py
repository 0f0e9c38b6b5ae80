"""Space-separated tokens with the classic ``String.split(" ")`` rules.

Leading and inner empty tokens are kept, trailing empty tokens are dropped, an empty line
gives one empty token and a line of only spaces gives none. Only U+0020 separates tokens:
tabs, no-break spaces and carriage returns stay inside tokens. Spark's ``split`` keeps
trailing empty tokens, so the trailing spaces are removed first (``rtrim`` strips U+0020
only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens; null for a null line."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def explode_tokens(line: Column | str, pos_name: str = "token_pos", token_name: str = "word"):
    """Expressions for ``select``: 1-based position and token, one row per token."""
    return F.posexplode(split_tokens(line)).alias(pos_name, token_name)
