"""Numerical operators against brute-force numpy versions and small exact cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vectorlab.functions.vectors import pearson
from vectorlab.operators.descent import least_squares_descent, svm_descent
from vectorlab.operators.metrics import mean_squared_error, roc_auc, roc_auc_binned
from vectorlab.operators.pca import apply_pca, eigen_components, fit_pca
from vectorlab.operators.stats import group_covariance, group_moments
from vectorlab.plans.training import labelled_pca_examples_split, svm_train_weights
from vectorlab.operators.parse import finite_desc_vectors


def _by_set(rows, col="features"):
    out = {}
    for r in rows:
        out.setdefault(r["set_name"], []).append((r["row_id"], r[col]))
    return {k: np.array([v for _, v in sorted(vals)]) for k, vals in out.items()}


@pytest.fixture(scope="module")
def desc_matrices(spark):
    return _by_set(finite_desc_vectors(spark, data_dir("sf0.01")).collect())


def test_identity_loadings_without_centring(spark):
    # variances 4 and 1 on uncorrelated axes: loadings are the identity, projection equals input
    df = spark.createDataFrame(
        [("s", i, v) for i, v in enumerate([[12.0, 5.0], [8.0, 5.0], [10.0, 6.0], [10.0, 4.0]])],
        "set_name string, row_id long, features array<double>",
    )
    cov = group_covariance(df, ["set_name"])
    comps = eigen_components(cov, ["set_name"], 2).orderBy("component").collect()
    assert np.allclose(comps[0].vector, [1.0, 0.0]) and np.allclose(comps[1].vector, [0.0, 1.0])
    assert np.allclose([c.share for c in comps], [0.8, 0.2])
    out = apply_pca(df, fit_pca(df, ["set_name"], 2), ["set_name"]).orderBy("row_id").collect()
    assert [r.projected for r in out] == [r.features for r in out]


def test_pearson_cases(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], b) for b in ([2.0, 4.0, 6.0], [3.0, 2.0, 1.0], [1.0, 3.0, 2.0], [1.0, 1.0, 1.0])],
        "a array<double>, b array<double>",
    )
    r = [row.r for row in df.select(pearson(F.col("a"), F.col("b")).alias("r")).collect()]
    assert math.isclose(r[0], 1.0) and math.isclose(r[1], -1.0) and math.isclose(r[2], 0.5)
    assert math.isnan(r[3])


def _two_rows(spark):
    return spark.createDataFrame(
        [("s", [1.0, 0.0], 1.0), ("s", [0.0, 1.0], 0.0)],
        "set_name string, projected array<double>, label double",
    )


def test_svm_first_steps(spark):
    w1, _ = svm_descent(_two_rows(spark), iterations=1)
    assert np.allclose(w1.first().weights, [0.5, -0.5])
    w2, _ = svm_descent(_two_rows(spark), iterations=2)
    assert np.allclose(w2.first().weights, [0.850018, -0.850018], atol=1e-6)


def test_least_squares_first_steps(spark):
    w1 = least_squares_descent(_two_rows(spark), k=2, iterations=1).first()
    assert np.allclose(w1.weights, [0.5, 0.0])
    w2 = least_squares_descent(_two_rows(spark), k=2, iterations=2).first()
    assert np.allclose(w2.weights, [0.676777, 0.0], atol=1e-6)


def _numpy_descent(x, y, hinge, iterations=100, reg=0.01, tol=0.001):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = 1 / math.sqrt(t)
        if hinge:
            s = 2 * y - 1
            hit = s * (x @ w) < 1
            g = (-(s[:, None] * x) * hit[:, None]).mean(axis=0)
            new = (1 - eta * reg) * w - eta * g
        else:
            g = ((x @ w - y)[:, None] * x).mean(axis=0)
            new = w - eta * g
        change = np.linalg.norm(new - w)
        w = new
        if t > 1 and change < tol * max(np.linalg.norm(w), 1.0):
            return w, t
    return w, iterations


@pytest.mark.parametrize("hinge", [True, False])
def test_descent_matches_numpy_recurrence(spark, hinge):
    ex = labelled_pca_examples_split(spark, data_dir("sf0.01"), 0.6 if hinge else 0.7)
    train = ex.where("is_train")
    if hinge:
        got, _ = svm_descent(train)
    else:
        got = least_squares_descent(train)
    got = {r.set_name: (np.array(r.weights), r.iterations) for r in got.collect()}
    rows = train.collect()
    sets = {}
    for r in rows:
        sets.setdefault(r.set_name, []).append((r.row_id, r.projected, r.label))
    for name, vals in sets.items():
        vals.sort()
        x = np.array([v[1] for v in vals])
        y = np.array([v[2] for v in vals])
        w, it = _numpy_descent(x, y, hinge)
        assert got[name][1] == it
        scale = max(1.0, np.abs(w).max())
        assert np.allclose(got[name][0], w, rtol=1e-8, atol=1e-9 * scale)


def test_auc_and_mse_small_case(spark):
    df = spark.createDataFrame(
        [("g", 0.9, 1.0), ("g", 0.5, 1.0), ("g", 0.5, 0.0), ("g", 0.1, 0.0), ("one", 0.3, 1.0)],
        "k string, score double, label double",
    )
    auc = {r.k: r.auc for r in roc_auc(df, ["k"]).collect()}
    assert math.isclose(auc["g"], 0.875) and auc["one"] is None
    mse = {r.k: r.mse for r in mean_squared_error(df, ["k"]).collect()}
    assert math.isclose(mse["g"], (0.01 + 0.25 + 0.25 + 0.01) / 4)


def _brute_auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 40, None])
def test_auc_matches_brute_force(spark, ranges):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(3):
        scores = np.round(rng.normal(size=300), 1)  # rounding makes many ties
        labels = (rng.random(300) < 0.4 + 0.1 * g).astype(float)
        rows += [(f"g{g}", float(s), float(lab)) for s, lab in zip(scores, labels)]
    df = spark.createDataFrame(rows, "k string, score double, label double")
    got = {r.k: r.auc for r in roc_auc(df, ["k"], ranges=ranges).collect()}
    binned = {r.k: r.auc for r in roc_auc_binned(df, ["k"], n_bins=1000).collect()}
    for g in range(3):
        s = np.array([r[1] for r in rows if r[0] == f"g{g}"])
        lab = np.array([r[2] for r in rows if r[0] == f"g{g}"])
        assert math.isclose(got[f"g{g}"], _brute_auc(s, lab), rel_tol=1e-12)
        assert abs(binned[f"g{g}"] - _brute_auc(s, lab)) < 0.005


def test_svm_weights_query_has_eight_per_set(spark):
    rows = svm_train_weights(spark, data_dir("sf0.01")).collect()
    per_set = {}
    for r in rows:
        per_set.setdefault(r.set_name, set()).add(r.feature)
    assert per_set and all(v == set(range(8)) for v in per_set.values())


def test_moments_summarizer_matches_per_group(spark):
    df = spark.createDataFrame(
        [("a", [1.0, 2.0]), ("a", [3.0, 6.0]), ("b", [5.0, 5.0])],
        "set_name string, features array<double>",
    )
    got = {r.set_name: r for r in group_moments(df, ["set_name"]).collect()}
    assert got["a"].mean == [2.0, 4.0] and got["a"].variance == [2.0, 8.0]
    assert got["b"].n == 1


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_partial_sums_are_whole_at_any_tree_depth(spark, fan_in):
    from vectorlab.operators.reduce import pack, sum_by_key

    rows = [(f"k{i % 5}", i % 3, pack(np.arange(4.0) * i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, j int, _v binary").repartition(9)
    got = sum_by_key(df, ["k", "j"], 9, 15, fan_in)
    for (k, j), vec in got.items():
        ids = [i for i in range(200) if f"k{i % 5}" == k and i % 3 == j]
        assert np.allclose(vec, np.arange(4.0) * sum(ids))
    assert len(got) == 15


@pytest.mark.parametrize("ranges", [1, 40, None])
def test_exact_median_matches_numpy(spark, ranges):
    from vectorlab.operators.metrics import exact_median

    rng = np.random.default_rng(9)
    rows = []
    for g, n in (("odd", 101), ("even", 100), ("ties", 40), ("one", 1)):
        vals = np.round(rng.normal(size=n), 1 if g == "ties" else 6)
        rows += [(g, float(v)) for v in vals]
    rows.append(("odd", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", ranges).collect()}
    for g in ("odd", "even", "ties", "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert math.isclose(got[g], float(np.median(vals)), rel_tol=1e-12, abs_tol=1e-12)


def test_svm_trace_states_the_objective(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 3))
    y = (x[:, 0] > 0.2).astype(float)
    df = spark.createDataFrame([("s", a.tolist(), float(b)) for a, b in zip(x, y)], "set_name string, projected array<double>, label double")
    for parts in (1, 5):
        weights, trace = svm_descent(df.repartition(parts), trace=True)
        (model,) = weights.collect()
        w, steps = _numpy_descent(x, y, True)
        assert model.iterations == steps and np.allclose(model.weights, w, rtol=1e-8)
        last = max(trace.collect(), key=lambda r: r.t)
        hinge = np.maximum(0.0, 1.0 - (2 * y - 1) * (x @ w)).mean()
        assert last.t == steps and math.isclose(last.objective, hinge + 0.005 * float(w @ w), rel_tol=1e-8)


def test_fold_whose_model_sees_one_class_counts_half(spark):
    """All positive rows lie in fold 0, so its model sees none and ranks all rows equal."""
    from vectorlab.functions.hashing import hash_fold, unit_hash
    from vectorlab.plans.training import run_logistic_cv

    ids = spark.range(400).select(F.col("id").alias("row_id"), hash_fold(F.col("id"), 3, 11).alias("fold"), unit_hash(F.col("id"), "split", 11).alias("u"))
    rows = ids.select(
        F.lit("s").alias("set_name"),
        "row_id",
        ((F.col("fold") == 0) & (F.col("row_id") % 2 == 0)).cast("double").alias("label"),
        F.array(F.sin("row_id"), F.cos("row_id")).alias("features"),
    )
    run = run_logistic_cv(rows)
    assert [r.mean_auc for r in run.grid.collect()] == [0.5, 0.5]
    chosen = run.metrics().first()
    assert (chosen.cv_auc, chosen.reg_param) == (0.5, 0.1)


@pytest.mark.parametrize("piece", [1, 7, 1 << 16])
def test_covariance_does_not_depend_on_its_pieces(spark, monkeypatch, piece):
    from vectorlab.operators import stats

    monkeypatch.setattr(stats, "PIECE", piece)
    rng = np.random.default_rng(2)
    x = {"a": rng.normal(size=(70, 5)) + 100, "b": rng.normal(size=(9, 3)), "one": np.ones((1, 4))}
    rows = [(k, v.tolist()) for k, m in x.items() for v in m]
    df = spark.createDataFrame(rows, "set_name string, features array<double>").repartition(6)
    got = {r.set_name: np.array(r.cov).reshape(r.d, r.d) for r in group_covariance(df, ["set_name"]).collect()}
    assert got.keys() == {"a", "b"}
    for k, cov in got.items():
        assert np.allclose(cov, np.cov(x[k].T), atol=1e-12)
