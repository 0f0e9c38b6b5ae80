"""Change logs of updating tables, whatever their aggregation.

A streaming aggregation in update mode gives the new rows of the groups that a micro-batch changed, in complete
mode the whole table. Compared with the rows given out last, that becomes a retract log: ``is_add`` false
withdraws a row, true adds one. Applied in order of ``batch_id``, withdrawals first, the log rebuilds the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.files import write_batch_partition
from .latest_rows import DEFAULT_SHARDS, LatestRows


def table_changes(log_path: str, state_path: str, keys: list[str], complete: bool = False,
                  shards: int = DEFAULT_SHARDS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of the change log of a table with one row per ``keys``.

    A row that did not change makes no entry. With ``complete``, for streams in complete mode, a row that is no
    longer there is withdrawn; in update mode it stays. A repeated batch replaces its own entries.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.persist()
        row, layout = F.struct(*batch.columns), batch.schema
        last = LatestRows(batch, state_path, batch_id, keys, shards)
        touched = last.shards_of(new_rows) | (last.versions.keys() if complete else set())
        # Grouping takes nulls in a key as equal, and each side has one row per key at most.
        both = (new_rows.select(*keys, row.alias("new"), F.lit(None).cast(layout).alias("old"))
                .union(last.read(touched, layout).select(*keys, F.lit(None).cast(layout), row))
                .groupBy(*keys).agg(F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))).persist()
        try:
            entry = lambda is_add, side: F.struct(F.lit(is_add).alias("is_add"), F.col(side).alias("row"))
            changed = both.where(~F.col("new").eqNullSafe(F.col("old")) & (F.lit(complete) | F.col("new").isNotNull()))
            log = changed.select(F.inline(F.array(entry(False, "old"), entry(True, "new")))).where("row IS NOT NULL")
            write_batch_partition(log.select("is_add", "row.*"), log_path, batch_id)
            kept = F.col("new") if complete else F.coalesce("new", "old")
            last.write(both.select(kept.alias("row")).where("row IS NOT NULL").select("row.*"), touched)
        finally:
            both.unpersist()
            new_rows.unpersist()
    return write
