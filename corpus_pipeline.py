"""From raw documents to token files for training, in five stages.

Documents of bad quality go; of near-duplicates one stays; documents with benchmark passages go; the sources are
mixed to their target weights; the mix is written as token files in training order. Each stage reads the Parquet
files that the one before has written, so a broken-off run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import decontaminate, mixing, quality, simhash, token_shards
from tallystream.llm.shared import shared_folder
from tallystream.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier fitted on ``labels`` does not reject."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.is_held_out(F.col("doc_id")))
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that repeat no passage of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in training order, one row per sequence."""
    return token_shards.shard_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Results between stages stay in the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
