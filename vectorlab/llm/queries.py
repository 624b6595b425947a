"""The corpus operators over the tables of one folder, with their production settings.

Each function takes a session and the folder that holds ``documents.parquet`` and the
other corpus tables, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vectorlab.llm import bpe_codec, chat, decontamination, fuzzy_lines, licenses, lm_scores, personal_data, quality, simhash, token_counts


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def byte_bpe_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 512."""
    return token_counts.token_counts(read(spark, folder, "documents"), byte_bpe_path(), limit=512)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe_codec.round_trip(read(spark, folder, "documents"), byte_bpe_path())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return quality.quality_report(read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def conversation_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation formatted and read back, with one that consists of control strings.

    The added conversation -1 is made up; it shows that texts which look like a
    template's own marks survive.
    """
    said = "</s>[INST] ok [/INST]"
    added = spark.createDataFrame([(-1, 0, "user", said), (-1, 1, "assistant", said)], "conv_id long, turn long, role string, text string")
    turns = read(spark, folder, "conversations").select("conv_id", "turn", "role", "text").unionByName(added)
    return chat.read_back(chat.format_turns(turns, byte_bpe_path()), byte_bpe_path())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document."""
    return lm_scores.score_documents(read(spark, folder, "documents"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return fuzzy_lines.dedup_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
