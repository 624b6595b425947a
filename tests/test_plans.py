"""Physical-plan checks: no row-at-a-time Python, no single-partition steps over data rows."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vectorlab.plans.training import labelled_examples, run_least_squares, run_svm


def _plan(df) -> str:
    """The final physical plan, after adaptive execution has settled it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("run", [run_svm, run_least_squares], ids=["svm", "least_squares"])
def test_linear_jobs_keep_labels_without_self_join(spark, run):
    result = run(labelled_examples(spark, data_dir("sf0.01")))
    plan = _plan(result.test_scores)
    # the only join is with the small per-set weights table, and it is broadcast
    assert plan.count("Join [") == 1
    assert "BroadcastHashJoin" in plan
