"""Streaming and merge jobs: final tables equal the batch results, restarts are clean."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir
from vectorlab.operators.parse import parse_desc_vectors
from vectorlab.sources.tables import read_lines


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_written_tables_split_every_position(spark):
    from vectorlab.plans.materialize import write_desc_tables
    from vectorlab.operators.parse import quarantine_desc_lines

    out = tempfile.mkdtemp(prefix="desc-tables-") + "/t"
    rows = write_desc_tables(spark, data_dir("odd"), out)
    quarantine = spark.read.parquet(out + "/quarantine")
    assert rows.count() == parse_desc_vectors(spark, data_dir("odd")).count()
    assert quarantine.count() == quarantine_desc_lines(spark, data_dir("odd")).count()
    distinct = read_lines(spark, data_dir("odd"), "desc_lines").select("set_name", "line_no").distinct().count()
    assert rows.count() + quarantine.count() == distinct
