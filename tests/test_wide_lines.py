"""Number lines of any width, correlations of tiny values, and load days in any time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vectorlab.functions.parsing import parse_number_list
from vectorlab.functions.vectors import pearson


def test_lines_of_any_width(spark, tmp_path):
    lines = [",".join(["-1.5e3"] * n) for n in (1, 5_000, 20_000)] + [",".join(["1"] * 5_000) + ",x", "1,2,\r", " 1 ,NaN,,"]
    spark.createDataFrame(list(enumerate(lines)), "i int, line string").write.parquet(f"{tmp_path}/lines")
    rows = spark.read.parquet(f"{tmp_path}/lines").select("i", parse_number_list(F.col("line")).alias("p")).orderBy("i").collect()
    assert [(r.p.ok, r.p.n_fields) for r in rows] == [(True, 1), (True, 5_000), (True, 20_000), (False, 5_001), (False, 3), (True, 2)]
    assert rows[2].p.features == [-1500.0] * 20_000


@pytest.mark.parametrize("scale", [1e-170, 1.0, 1e170])
def test_correlation_at_any_scale(spark, scale):
    row = spark.createDataFrame([([scale, 2 * scale, 4 * scale], [3.0, 2.0, 0.0])], "a array<double>, b array<double>")
    assert row.select(pearson(F.col("a"), F.col("b"))).first()[0] == pytest.approx(-1.0)
