"""A table of rows per key that micro-batches keep current, in files by hash of the key.

A batch reads and rewrites only the shards that its own keys fall into, so its cost follows what it brings,
not what the stream has ever seen. A small index names the batch that last wrote each shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark lists up to this many folders without a job of its own. Take more for tables of many GB, so that a batch of few keys rewrites less.
DEFAULT_SHARDS = 32
INDEX_SCHEMA = "shard int, version long, shards int"


class LatestRows:
    """The table in ``path`` as batch ``batch_id`` of a stream finds it, keyed by ``keys`` (null is a key like any other).

    Batch N starts from what batch N-1 left and writes beside it, so a batch repeated after a failure finds
    the same rows and replaces only its own. ``shards`` counts from the stream's first batch; later batches keep
    that number. Folders under ``path/rows`` that the newest index does not name may be deleted at any time.
    """

    def __init__(self, example: DataFrame, path: str, batch_id: int, keys: list[str], shards: int = DEFAULT_SHARDS):
        self.spark, self.path, self.batch_id, self.keys = example.sparkSession, path, batch_id, keys
        self.versions: dict[int, int] = {}
        if batch_id > 0:
            index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index/{batch_id - 1}").collect()
            self.versions = {row.shard: row.version for row in index if row.shard is not None}
            shards = index[0].shards
        self.shards = shards

    def _shard(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.shards)).cast("int")

    def shards_of(self, rows: DataFrame) -> set[int]:
        """The shards that the keys of ``rows`` fall into."""
        return {row.shard for row in rows.select(self._shard().alias("shard")).distinct().collect()}

    def read(self, touched: set[int], schema: str) -> DataFrame:
        """All rows of the shards ``touched``."""
        written = sorted(touched & self.versions.keys())
        if not written:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/rows/{self.versions[s]}/shard={s}" for s in written])

    def write(self, rows: DataFrame, touched: set[int], all_filled: bool = False) -> None:
        """Makes ``rows`` the whole content of the shards ``touched``. Other shards stay as they are. ``all_filled`` says that every
        touched shard has rows, which saves looking for empty ones."""
        folder = f"{self.path}/rows/{self.batch_id}"
        # Rebalancing gives a shard with very many rows to several tasks.
        (rows.withColumn("shard", self._shard()).hint("rebalance", "shard")
         .write.mode("overwrite").partitionBy("shard").parquet(folder))
        filled = touched
        if not all_filled:
            filled = {row.shard for row in self.spark.read.schema("shard int").parquet(folder).distinct().collect()}
        versions = {s: v for s, v in self.versions.items() if s not in touched} | {s: self.batch_id for s in filled}
        index = [(s, v, self.shards) for s, v in sorted(versions.items())] or [(None, None, self.shards)]
        self.spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/{self.batch_id}")
