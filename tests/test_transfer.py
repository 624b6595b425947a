"""Models reloaded, moved to other sets or used on rows without a class; file combining by set."""

from __future__ import annotations

from tests.conftest import data_dir
from vectorlab.operators.parse import finite_desc_vectors
from vectorlab.plans.training import svm_model_roundtrip_scores, svm_test_scores


def test_reloaded_models_give_the_same_scores(spark):
    folder = data_dir("sf0.001")
    reloaded = sorted(map(tuple, svm_model_roundtrip_scores(spark, folder).collect()))
    assert reloaded and reloaded == sorted(map(tuple, svm_test_scores(spark, folder).collect()))
