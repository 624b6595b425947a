"""Declared-schema readers for the raw line tables and the model table.

Nothing is inferred: every read names its schema, so a changed file fails loudly
instead of silently re-typing a column. Readers take a folder (or an explicit
path) and return DataFrames; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLES = ("desc_lines", "meta_lines", "pca_lines", "labelled_lines")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("set_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("model_path", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("set_name", T.StringType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType()), False),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("saved_at", T.TimestampType(), False),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stored rows of one line table, copies included."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, table))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (set_name, line_no).

    Repeated rows with equal set_name and line_no are exact copies, so a DISTINCT
    over the three columns keeps one row per position. It plans as a hash
    aggregate with a map-side partial step that drops copies before the shuffle,
    and the shuffle key includes line_no, so a hot set spreads over all
    partitions. The explicit not-null filter keeps every branch that reads the
    same table identical, so a query that uses the result twice (lines plus
    their per-set width) shares one exchange instead of deduplicating twice.
    """
    return (
        lines.where(F.col("set_name").isNotNull() & F.col("line_no").isNotNull())
        .select("set_name", "line_no", "line")
        .distinct()
    )


def read_distinct_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return distinct_lines(read_lines(spark, folder, table))


def read_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(table_path(folder, "stored_models"))
