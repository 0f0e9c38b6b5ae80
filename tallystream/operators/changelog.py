"""Retract change logs of an updating count table.

Given each record's running count in its group (from
:func:`tallystream.operators.ordered.running_count`), the change log withdraws the group's
previous value and adds the new one: ``(false, previous)`` then ``(true, new)``, with no
withdrawal for a group's first record. A group with r records gives 2r - 1 changes. The
expansion is a per-row ``inline``; it moves no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retract_log(df: DataFrame, position: str, value_of: Column | None = None,
                previous_of: Column | None = None, flag: str = "is_add", out: str = "cnt") -> DataFrame:
    """One or two change rows per input row.

    ``position`` is the record's 1-based position in its group. ``value_of`` is the table's
    value after the record (default: the position), ``previous_of`` its value before (default:
    position - 1). The input's other columns are kept on both rows.
    """
    pos = F.col(position)
    new_value = value_of if value_of is not None else pos
    old_value = previous_of if previous_of is not None else pos - 1
    changes = F.when(
        pos > 1,
        F.array(F.struct(F.lit(False).alias(flag), old_value.cast("long").alias(out)),
                F.struct(F.lit(True).alias(flag), new_value.cast("long").alias(out))),
    ).otherwise(F.array(F.struct(F.lit(True).alias(flag), new_value.cast("long").alias(out))))
    rest = [c for c in df.columns if c != position]
    return df.select(*rest, F.inline(changes))


def adds_only(changes: DataFrame, flag: str = "is_add") -> DataFrame:
    """The ``true`` side of a change log: every successive value, not only the last."""
    return changes.where(F.col(flag)).drop(flag)
