"""Files, memory and passes that must not grow faster than the rows."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vectorlab.functions.parsing import NEXT_FIELD
from vectorlab.operators import blocks, parse
from vectorlab.plans import training

SETS, TASKS = 6, 8


@pytest.fixture
def many_tasks(spark):
    """Small tables keep all their shuffle partitions, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, old)


def _lines(spark):
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3 * 86_400)
    return spark.range(600).repartition(TASKS).select(
        F.concat(F.lit("s"), F.col("id") % SETS).alias("set_name"), F.col("id").alias("line_no"),
        F.concat_ws(",", "id", F.col("id") * 2).alias("line"), at.alias("loaded_at"),
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_checked_after_copies_are_gone(spark, monkeypatch):
    written = []
    monkeypatch.setattr(parse, "stored", lambda table, name: written.append(table) or table)
    rows = parse.finite_desc_vectors(spark, data_dir("sf0.001"))
    assert not [line for line in _plan(written[0]).splitlines() if "Filter" in line and NEXT_FIELD in line]
    assert rows.count() > 0


def test_packing_rows_of_many_keys_holds_little(monkeypatch):
    monkeypatch.setattr(blocks, "HELD_BYTES", 50 * 8)
    taken = []

    def batches():
        for i in range(100):
            taken.append(i)
            yield pd.DataFrame({"key": [i], "_x": [np.ones(10)], "_y": [1.0]})

    packed = blocks._pack(["key"])(batches())
    first = next(packed)
    assert len(taken) < 10
    assert sorted([*first["key"], *(k for block in packed for k in block["key"])]) == list(range(100))


def test_sweeps_project_once_for_each_component_count(spark, monkeypatch):
    counts = []
    project = training.projected_examples
    monkeypatch.setattr(training, "projected_examples", lambda rows, k: counts.append(k) or project(rows, k))
    training.svm_parameter_sweep(spark, data_dir("sf0.001"), components=(8,), shares=(0.6, 0.7), limits=(2,))
    assert counts == [8]
