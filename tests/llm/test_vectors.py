"""Vector operators against brute force, on small made-up vectors."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlab.llm import hard_negatives
from vectorlab.llm.eigenpairs import count_positive, leading_eigenpairs
from vectorlab.llm.hard_negatives import mine_hard_negatives
from vectorlab.llm.hilbert import hilbert_keys
from vectorlab.llm.whitening import whiten

#: Extra columns have names that the operators use inside.
SCHEMA = "vec_id long, label int, embedding array<double>, x string, id string, kind string, block string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("dims,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_all_cells_step_by_step(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def matrices():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        x = rng.standard_normal((3 * size, size))
        yield np.atleast_2d(np.cov(x.T))
        x[:, : size // 2] = x[:, [0]]  # copies of one column leave eigenvalues of zero
        yield np.atleast_2d(np.cov(x.T))
        yield np.eye(size) + 1.0  # all but one eigenvalue are equal
        yield np.zeros((size, size))
        yield x[:size] + x[:size].T  # eigenvalues of both signs


def test_eigenpairs_equal_a_full_decomposition():
    for matrix in matrices():
        want = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (-0.3, 0.4, 1.7):
            assert count_positive(matrix - shift * np.eye(len(matrix))) == (want > shift).sum()
        values, vectors = leading_eigenpairs(matrix, 8)
        assert values == pytest.approx(want[:8], abs=1e-11)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-1000, 1000, (300, 12)) + 100_000
    x[:, 3] = 7  # a dimension without variance
    odd = [(900, 1, None), (901, 1, []), (902, 1, [None] * 12), (903, 1, [float("nan")] * 12), (904, 1, [float("inf")] * 12), (905, 1, [1.0])]
    rows = [(i, None, [float(c) for c in v]) for i, v in enumerate(x)]
    got = whiten(table(spark, [*rows, *odd]), k=5).toPandas()
    assert len(got) == 1500 and (got.n == 300).all()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert got.identity_error.max() < 1e-9
    assert sorted(set(got.explained), reverse=True) == pytest.approx(values[:-6:-1] / values.sum(), rel=1e-9)
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(exact))


def test_whitening_of_equal_or_missing_vectors(spark):
    same = whiten(table(spark, [(1, 0, [2.0, 3.0])] * 4)).toPandas()
    assert len(same) == 8 and same.whitened.isna().all() and (same.deviation == 0).all()
    assert whiten(table(spark, [(1, 0, None)])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def brute_negatives(rows, positives, negatives):
    out = set()
    for a, kind, x in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(x, y)), b, k) for b, k, y in rows if b != a)
        for s, p, _ in [r for r in scored if r[2] == kind][:positives]:
            fits = [(t, b) for t, b, k in scored if k != kind and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, i + 1, b, -s, -t) for i, (t, b) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("clusters,window_limit", [(False, 16_384), (True, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, clusters, window_limit):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PASS_WINDOWS", window_limit)
    rng = np.random.default_rng(11)
    x = rng.integers(-40, 40, (400, 6))
    if clusters:
        x = x // 20 + rng.integers(-60, 60, (12, 6))[rng.integers(0, 12, 400)]
    x[100:180] = x[100]  # many equal vectors, so many ties
    rows = [(i, int(i * 7 % 3), [int(c) for c in v]) for i, v in enumerate(x)]
    odd = [(500, None, rows[0][2]), (None, 1, rows[0][2]), (510, 1, None), (520, 1, [None] * 6), (530, 1, [1])]
    data = table(spark, [(i, k, v and [None if c is None else float(c) for c in v]) for i, k, v in [*rows, *odd]])
    got = mine_hard_negatives(data, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_negatives(rows, 3, 4)


def test_blocks_out_of_reach_are_not_read(spark, tmp_path):
    """Windows near one of two far clusters need the blocks of that cluster only."""
    rows = [(i, 0, False, [100 + i % 5 if i % 2 else -100 - i % 5, i % 3]) for i in range(4000)]
    blocks = hard_negatives.write_blocks(spark.createDataFrame(rows, "id long, kind long, anchor boolean, x array<long>"), str(tmp_path / "b"))
    window = spark.createDataFrame([(1, 1, 9, [100, 0], 5000, 20_000)], "anchor long, partner long, kind long, x array<long>, low long, high long")
    reach = hard_negatives.Windows(window.toArrow(), same=False, top=3).reach
    zones = blocks.collect()
    needed = [z for z in zones if len(reach(z.low, z.high, z.labels, np.array([hard_negatives.LEAST])))]
    assert 0 < len(needed) < len(zones)
    assert sum(i % 2 for z in needed for i in z.ids) == 2000


def test_hard_negatives_without_rows(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(table(spark, []), anchors).count() == 0
    assert mine_hard_negatives(table(spark, [(1, 1, [1.0]), (3, 2, [2.0])]), anchors).count() == 0
    assert mine_hard_negatives(table(spark, [(10, 1, [1.0])]), anchors).count() == 0
