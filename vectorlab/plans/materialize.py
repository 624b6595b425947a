"""Write parsed tables for downstream jobs: typed rows partitioned by set, plus quarantine.

The parse runs once per call: the classified rows are cached while both outputs
are written, so typed rows and quarantine come from the same pass and every
distinct position lands in exactly one of them. Downstream jobs then read the
typed table with partition pruning on ``set_name``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vectorlab.operators.parse import (
    classify_desc_lines,
    classify_labelled_lines,
    good_examples,
    good_vectors,
    quarantined,
)
from vectorlab.sources.tables import read_lines


def _write_both(classified: DataFrame, typed: DataFrame, out_path: str, mode: str) -> None:
    cached = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed.write.mode(mode).partitionBy("set_name").parquet(f"{out_path}/rows")
        quarantined(cached).write.mode(mode).parquet(f"{out_path}/quarantine")
    finally:
        cached.unpersist()


def write_desc_tables(
    spark: SparkSession, folder: str, out_path: str, mode: str = "overwrite"
) -> DataFrame:
    """Typed descriptor vectors (by set) and quarantined lines under ``out_path``."""
    classified = classify_desc_lines(read_lines(spark, folder, "desc_lines"))
    _write_both(classified, good_vectors(classified), out_path, mode)
    return spark.read.parquet(f"{out_path}/rows")


def write_labelled_tables(
    spark: SparkSession, folder: str, out_path: str, mode: str = "overwrite"
) -> DataFrame:
    """Typed labelled examples (by set) and quarantined lines under ``out_path``."""
    classified = classify_labelled_lines(read_lines(spark, folder, "labelled_lines"))
    _write_both(classified, good_examples(classified).drop("width"), out_path, mode)
    return spark.read.parquet(f"{out_path}/rows")
