"""Read the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame. Column pruning and filters reach the scan.

    With ``schema`` (the table's known layout) Spark reads the files without inferring it from
    their footers first."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files in ``path``; no rows where nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
