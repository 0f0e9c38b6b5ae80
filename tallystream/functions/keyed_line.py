"""Decoding of socket lines ``"<key> <epoch_ms>"`` into (key, ts, n = 1).

Tokens follow :func:`tallystream.functions.tokens.split_tokens`. A line is valid when it has at
least two tokens and the second is an optional sign and decimal digits within the signed
64-bit range; further tokens are ignored. Everything else (one token, a doubled space, a tab,
a carriage return, a decimal point, overflow, a leading space) is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import split_tokens


def decode_keyed_lines(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                       flag: str = "valid") -> DataFrame:
    """Adds ``key``, ``ts`` (bigint), ``n`` (int, 1) and the boolean ``flag``."""
    keep = list(df.columns) if keep is None else list(keep)
    toks = split_tokens(F.col(value_col))
    staged = df.select(*keep, toks.alias("__t"))
    second = F.get(F.col("__t"), 1)
    ts_num = F.expr("try_cast(get(__t, 1) AS BIGINT)")
    ok = F.coalesce((F.size("__t") >= 2) & second.rlike(r"^[+-]?[0-9]+\z") & ts_num.isNotNull(),
                    F.lit(False))
    checked = staged.select(*keep, "__t", ok.alias("__ok"))
    fenced = checked.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], "__t", "__ok"))))
    valid = F.col("__ok")
    return fenced.select(*keep,
                         F.when(valid, F.get(F.col("__t"), 0)).alias("key"),
                         F.when(valid, F.expr("try_cast(get(__t, 1) AS BIGINT)")).alias("ts"),
                         F.when(valid, F.lit(1)).cast("int").alias("n"),
                         valid.alias(flag))


def tap_line(label: str | None, *cols: Column) -> Column:
    """``label> (c1,c2,...)``, or ``(c1,c2,...)`` without a label: the tuple text a printing
    sink shows."""
    parts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    prefix = f"{label}> (" if label else "("
    return F.concat(F.lit(prefix), F.concat_ws(",", *parts), F.lit(")"))
