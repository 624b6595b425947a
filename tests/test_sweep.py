"""Parameter sweeps agree with the jobs whose settings they vary."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vectorlab.plans.training import linreg_job, linreg_parameter_sweep


def test_least_squares_sweep_contains_the_job(spark):
    folder = data_dir("sf0.001")
    rows = linreg_parameter_sweep(spark, folder, components=(8,), shares=(0.7,), limits=(10, 100)).collect()
    assert {(r.max_iterations, r.step) for r in rows} == {(10, 1.0), (10, 0.1), (100, 1.0), (100, 0.1)}
    assert all(r.iterations <= r.max_iterations for r in rows)
    job = {r.set_name: r for r in linreg_job(spark, folder).collect()}
    own = {r.set_name: r for r in rows if (r.max_iterations, r.step) == (100, 1.0)}
    assert own.keys() == job.keys() and own
    for name, r in own.items():
        assert (r.n_train, r.n_test) == (job[name].n_train, job[name].n_test)
        assert r.auc == pytest.approx(job[name].auc, rel=1e-9) if r.auc is not None else job[name].auc is None
        assert r.test_mse == pytest.approx(job[name].test_mse, rel=1e-9, nan_ok=True)
