"""Training jobs: SVM and least squares on 8 components, cross-validated logistic.

Each job works on an *examples* table ``(set_name, row_id, label, features)``
and treats every set independently; all sets train together, one grouped
aggregate per optimisation step.

* SVM: components on all rows, 60/40 hash split, 100 hinge-loss descent steps,
  raw-margin scores, exact test ROC area and mean squared error. The trained
  models are stored, reloaded and re-scored as a check.
* Least squares: the same with a 70/30 split and squared loss.
* Logistic: 70/30 split, 3 hash folds, penalties 0.1 and 0.01 chosen by mean
  fold ROC area (tie: 0.1), refit on all training rows, 0.5 threshold.
  Optionally with 8 components fitted inside every fit.

The metrics are not comparable across jobs: SVM scores are raw margins,
least-squares scores are unbounded, and logistic predictions are hard 0/1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.functions.vectors import dot
from vectorlab.operators.descent import (
    MAX_ITER,
    least_squares_descent,
    least_squares_divergence,
    score_linear,
    svm_descent,
)
from vectorlab.operators.logistic import GRID, fit_logistic
from vectorlab.operators.metrics import mean_squared_error, roc_auc
from vectorlab.functions.parsing import binary_label
from vectorlab.operators.parse import (
    POSITIVE_TOKEN,
    finite_desc_vectors,
    finite_examples,
    number_meta_lines,
)
from vectorlab.operators.pca import N_COMPONENTS, apply_pca, fit_pca
from vectorlab.operators.split import N_FOLDS, with_fold, with_split
from vectorlab.sources.models import load_models, model_rows, save_models
from vectorlab.plans.combine import combine_lines
from vectorlab.sources.storage import reliable, scratch_path
from vectorlab.sources.tables import read_lines
from vectorlab.sources.text import write_labelled_text

SET = ["set_name"]


def split_membership(spark: SparkSession, folder: str) -> DataFrame:
    rows = finite_examples(spark, folder)
    return with_split(rows).select("set_name", "row_id", "u", "train_60", "train_70")


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_split(finite_examples(spark, folder)).where("train_70")
    return with_fold(rows).select("set_name", "row_id", "fold")


def projected_examples(examples: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Examples of sets with width >= k and >= 2 rows, projected on the set's k components."""
    model = fit_pca(examples, SET, k)
    return apply_pca(examples, model, SET).select("set_name", "row_id", "label", "projected")


# --------------------------------------------------------------------------- SVM / least squares


@dataclass
class LinearRun:
    """Everything one linear training run produces, for reuse across reports."""

    examples: DataFrame  # set_name, row_id, label, projected, is_train
    weights: DataFrame  # set_name, weights, iterations
    test_scores: DataFrame  # set_name, row_id, label, score
    trace: DataFrame | None = None

    def metrics(self) -> DataFrame:
        counts = self.examples.groupBy("set_name").agg(
            F.count_if("is_train").alias("n_train"),
            F.count_if(~F.col("is_train")).alias("n_test"),
        )
        auc = roc_auc(self.test_scores, SET).select("set_name", "auc")
        mse = mean_squared_error(self.test_scores, SET).select(
            "set_name", F.col("mse").alias("test_mse")
        )
        return (
            counts.join(auc, "set_name", "left")
            .join(mse, "set_name", "left")
            .select("set_name", "n_train", "n_test", "auc", "test_mse")
        )


def _splits(examples: DataFrame, components, shares) -> Iterator[tuple[int, float, DataFrame]]:
    """Examples as by :func:`_prepared` for each component count and training share.

    Components don't depend on the share, so rows are projected once for each count.
    """
    for k in components:
        projected = reliable(projected_examples(examples, k), resize=True)
        for share in shares:
            yield k, share, _split_at(projected, share)


def _prepared(examples: DataFrame, fraction: float, k: int = N_COMPONENTS) -> DataFrame:
    return _split_at(projected_examples(examples, k), fraction)


def _split_at(projected: DataFrame, fraction: float) -> DataFrame:
    return with_split(projected).withColumn(
        "is_train", F.col("u") < F.lit(fraction)
    ).select("set_name", "row_id", "label", "projected", "is_train")


def _materialised_split(examples: DataFrame, fraction: float, k: int = N_COMPONENTS) -> DataFrame:
    """Projected, split examples, checkpointed for the fit.

    The parsed examples feed the component fit (moments, covariance) and the
    projection; they are cached only while the checkpoint is written, so the
    parse runs once.
    """
    cached = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return reliable(_prepared(cached, fraction, k), resize=True)
    finally:
        cached.unpersist()


def _test_scores(prepared: DataFrame, weights: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    test = prepared.where(~F.col("is_train"))
    zeros = F.array_repeat(F.lit(0.0), k)
    joined = test.join(weights.select("set_name", "weights"), "set_name", "left")
    return joined.select(
        "set_name",
        "row_id",
        "label",
        dot(F.col("projected"), F.coalesce(F.col("weights"), zeros)).alias("score"),
    )


def run_svm(
    examples: DataFrame,
    trace: bool = False,
    k: int = N_COMPONENTS,
    fraction: float = 0.6,
    iterations: int = MAX_ITER,
) -> LinearRun:
    """SVM on ``k`` components; ``fraction`` of the rows train, for at most ``iterations`` steps."""
    return _fit_svm(_materialised_split(examples, fraction, k), trace, k, iterations)


def _fit_svm(prepared: DataFrame, trace: bool, k: int, iterations: int) -> LinearRun:
    weights, steps = svm_descent(
        prepared.where("is_train"), SET, "projected", "label", iterations, trace=trace
    )
    return LinearRun(prepared, weights, _test_scores(prepared, weights, k), steps)


def run_least_squares(
    examples: DataFrame, k: int = N_COMPONENTS, fraction: float = 0.7, iterations: int = MAX_ITER, step: float = 1.0
) -> LinearRun:
    """Least squares on ``k`` components; ``fraction`` of the rows train, for at most ``iterations`` steps."""
    return _fit_least_squares(_materialised_split(examples, fraction, k), k, iterations, step)


def _fit_least_squares(prepared: DataFrame, k: int, iterations: int, step: float) -> LinearRun:
    train = prepared.where("is_train")
    weights = least_squares_descent(train, SET, "projected", "label", k=k, iterations=iterations, step=step)
    return LinearRun(prepared, weights, _test_scores(prepared, weights, k))


def weights_long(weights: DataFrame) -> DataFrame:
    return weights.select(
        "set_name", F.posexplode("weights").alias("feature", "weight"), "iterations"
    ).select("set_name", F.col("feature").cast("int").alias("feature"), "weight", "iterations")


def labelled_examples(spark: SparkSession, folder: str) -> DataFrame:
    return finite_examples(spark, folder).select("set_name", "row_id", "label", "features")


def labelled_pca_examples_split(
    spark: SparkSession, folder: str, fraction: float
) -> DataFrame:
    """Projected labelled examples with ``is_train`` for a hash split at ``fraction``."""
    return _prepared(labelled_examples(spark, folder), fraction)


def svm_train_weights(spark: SparkSession, folder: str) -> DataFrame:
    return weights_long(run_svm(labelled_examples(spark, folder)).weights)


def linreg_train_weights(spark: SparkSession, folder: str) -> DataFrame:
    return weights_long(run_least_squares(labelled_examples(spark, folder)).weights)


def svm_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_svm(labelled_examples(spark, folder)).test_scores


def linreg_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_least_squares(labelled_examples(spark, folder)).test_scores


def svm_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    return run_svm(labelled_examples(spark, folder), trace=True).trace


def linreg_divergence_check(spark: SparkSession, folder: str) -> DataFrame:
    run = run_least_squares(labelled_examples(spark, folder))
    train = run.examples.where("is_train")
    return least_squares_divergence(train, run.weights, SET, "projected", "label").select(
        "set_name", "iterations", "train_mse", "zero_mse", "diverged"
    )


def store_and_check(
    run: LinearRun, kind: str, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Save the run's models, reload them and verify that they are the same."""
    spark = run.weights.sparkSession
    models = model_rows(run.weights, kind, intercept=0.0, threshold=None)
    save_models(models, path, mode)
    loaded = load_models(spark, path)
    parts = ["set_name", "weights", "intercept", "threshold"]
    if models.select(parts).exceptAll(loaded.select(parts)).count():
        raise RuntimeError("models changed when they were stored and loaded again")
    return loaded


def evaluate_svm(
    examples: DataFrame, model_path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    run = run_svm(examples)
    if model_path is not None:
        store_and_check(run, "svm", model_path, mode)
    return run.metrics()


def svm_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """SVM metrics per labelled set; the models are stored and reloaded as a check."""
    path = model_path or scratch_path(spark, "svm-models")
    return evaluate_svm(labelled_examples(spark, folder), path)


def linreg_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_least_squares(labelled_examples(spark, folder)).metrics()


def model_save_svm(
    spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Store each set's SVM (threshold cleared) and return the reloaded model table."""
    run = run_svm(labelled_examples(spark, folder))
    return store_and_check(run, "svm", path or scratch_path(spark, "svm-models"), mode)


def svm_model_roundtrip_scores(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Test-row scores from SVMs that were saved to the model table and loaded again.

    A model without a threshold gives raw margins, one with a threshold 0/1 predictions.
    """
    run = run_svm(labelled_examples(spark, folder))
    path = path or scratch_path(spark, "svm-models")
    save_models(model_rows(run.weights, "svm", intercept=0.0, threshold=None), path)
    scored = run.examples.where(~F.col("is_train")).join(load_models(spark, path), "set_name")
    margin = dot(F.col("projected"), F.col("weights")) + F.col("intercept")
    score = F.when(F.col("threshold").isNull(), margin).otherwise((margin > F.col("threshold")).cast("double"))
    return scored.select("set_name", "row_id", "label", score.alias("score"))


def svm_parameter_sweep(
    spark: SparkSession, folder: str, components=(8, 10), shares=(0.6, 0.7), limits=(10, 100)
) -> DataFrame:
    """SVM metrics per set for every combination of component count, training share and step limit."""
    runs = []
    for k, share, prepared in _splits(labelled_examples(spark, folder), components, shares):
        for limit in limits:
            run = _fit_svm(prepared, False, k, limit)
            runs.append(
                run.metrics()
                .join(run.weights.select("set_name", "iterations"), "set_name")
                .select(
                    "set_name",
                    F.lit(k).alias("n_components"),
                    F.lit(share).alias("train_share"),
                    F.lit(limit).alias("max_iterations"),
                    "iterations",
                    "n_train",
                    "n_test",
                    "auc",
                    "test_mse",
                )
            )
    return reduce(DataFrame.unionByName, runs)


def linreg_parameter_sweep(
    spark: SparkSession, folder: str, components=(8, 10), shares=(0.6, 0.7), limits=(10, 100), steps=(1.0, 0.1)
) -> DataFrame:
    """Least-squares metrics per set for every combination of settings, and whether the fit blew up."""
    runs = []
    for k, share, prepared in _splits(labelled_examples(spark, folder), components, shares):
        for limit, step in product(limits, steps):
            run = _fit_least_squares(prepared, k, limit, step)
            fit = least_squares_divergence(prepared.where("is_train"), run.weights, SET, "projected", "label")
            runs.append(
                run.metrics()
                .join(fit.select("set_name", "iterations", "diverged"), "set_name")
                .select(
                    "set_name",
                    F.lit(k).alias("n_components"),
                    F.lit(share).alias("train_share"),
                    F.lit(limit).alias("max_iterations"),
                    F.lit(step).alias("step"),
                    "iterations",
                    "n_train",
                    "n_test",
                    "auc",
                    "test_mse",
                    "diverged",
                )
            )
    return reduce(DataFrame.unionByName, runs)


# --------------------------------------------------------------------------- logistic


@dataclass
class LogisticRun:
    grid: DataFrame  # set_name, reg_param, mean_auc, chosen
    models: DataFrame  # refitted models: set_name, reg_param, intercept, weights
    chosen: DataFrame  # set_name, reg_param, intercept, weights (the selected penalty)
    predictions: DataFrame  # set_name, row_id, label, probability, prediction
    counts: DataFrame  # set_name, n_train, n_test

    def metrics(self) -> DataFrame:
        err = self.predictions.groupBy("set_name").agg(
            F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("test_error_rate")
        )
        cv = self.grid.where("chosen").select(
            "set_name", "reg_param", F.col("mean_auc").alias("cv_auc")
        )
        return (
            cv.join(self.counts, "set_name")
            .join(err, "set_name", "left")
            .select("set_name", "n_train", "n_test", "reg_param", "cv_auc", "test_error_rate")
        )


def _margin(features: str) -> F.Column:
    return F.col("intercept") + dot(F.col(features), F.col("weights"))


def run_logistic_cv(
    examples: DataFrame,
    reg_params=GRID,
    n_folds: int = N_FOLDS,
    pca_k: int | None = None,
    train_when: str = "train_70",
) -> LogisticRun:
    """Cross-validated logistic regression per set (see module docstring).

    Rows for which the column ``train_when`` is false are only predicted.
    """
    tagged = reliable(
        with_fold(with_split(examples)).select(
            "set_name", "row_id", "label", "features", F.col(train_when).alias("train_70"), "fold"
        ),
        resize=True,
    )
    train = tagged.where("train_70")
    test = tagged.where(~F.col("train_70"))
    models = fit_logistic(train, SET, reg_params, fold="fold", n_folds=n_folds, components=pca_k)
    # rows scored by each fit: held-out fold rows for CV fits, test rows for the refit
    scored_rows = train.withColumn("fit", F.col("fold")).unionByName(
        test.withColumn("fit", F.lit(n_folds))
    )
    scored = scored_rows.join(models, ["set_name", "fit"]).withColumn("margin", _margin("features"))
    fold_auc = roc_auc(
        scored.where(F.col("fit") < n_folds), ["set_name", "reg_param", "fit"], "margin"
    )
    mean_auc = fold_auc.groupBy("set_name", "reg_param").agg(
        # summed in fold order, so that equal folds give exactly equal means
        F.array_sort(F.collect_list(F.struct("fit", "auc"))).alias("folds")
    )
    known = F.filter("folds.auc", lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda s, v: s + v)
    mean_auc = mean_auc.select("set_name", "reg_param", F.try_divide(total, F.size(known)).alias("mean_auc"))
    refit = models.where(F.col("fit") == n_folds).drop("fit")
    grid = refit.select("set_name", "reg_param").join(mean_auc, ["set_name", "reg_param"], "left")
    preference = F.struct(
        F.coalesce(F.col("mean_auc"), F.lit(float("-inf"))), F.col("reg_param")
    )
    best = grid.groupBy("set_name").agg(F.max(preference).alias("_best")).select(
        "set_name", F.col("_best.reg_param").alias("_chosen_reg")
    )
    grid = grid.join(best, "set_name").select(
        "set_name", "reg_param", "mean_auc", (F.col("reg_param") == F.col("_chosen_reg")).alias("chosen")
    )
    chosen = refit.join(
        grid.where("chosen").select("set_name", "reg_param"), ["set_name", "reg_param"]
    )
    test_scored = scored.where(F.col("fit") == n_folds).join(
        grid.where("chosen").select("set_name", "reg_param"), ["set_name", "reg_param"]
    )
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    predictions = test_scored.select(
        "set_name",
        "row_id",
        "label",
        probability.alias("probability"),
        F.when(probability > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    counts = tagged.groupBy("set_name").agg(
        F.count_if("train_70").alias("n_train"), F.count_if(~F.col("train_70")).alias("n_test")
    )
    return LogisticRun(grid, refit, chosen, predictions, counts)


def logreg_train(spark: SparkSession, folder: str, reg_params=GRID) -> DataFrame:
    train = with_split(labelled_examples(spark, folder)).where("train_70")
    return fit_logistic(train, SET, reg_params).select(
        "set_name", "reg_param", "intercept", "weights"
    )


def logreg_grid_cv(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_cv(labelled_examples(spark, folder)).grid


def logreg_predict_test(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_cv(labelled_examples(spark, folder)).predictions


def logreg_cv_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_cv(labelled_examples(spark, folder)).metrics()


def logreg_cv_pca_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_cv(labelled_examples(spark, folder), pca_k=N_COMPONENTS).metrics()


def evaluate_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of the SVM, least-squares and logistic jobs on every labelled set."""
    return evaluate_examples(labelled_examples(spark, folder))


def evaluate_examples(
    examples: DataFrame,
    k: int = N_COMPONENTS,
    svm_share: float = 0.6,
    iterations: int = MAX_ITER,
    model_path: str | None = None,
) -> DataFrame:
    """Test metrics of all three models on examples, which are parsed once.

    With ``model_path``, each set's SVM is saved there. The component count, training
    share and step limit are those of the SVM.
    """
    examples = reliable(examples)
    svm_run = run_svm(examples, k=k, fraction=svm_share, iterations=iterations)
    if model_path is not None:
        save_models(model_rows(svm_run.weights, "svm"), model_path)
    lin_run = run_least_squares(examples)
    log_run = run_logistic_cv(examples)
    svm = svm_run.metrics().withColumn("job", F.lit("svm"))
    lin = lin_run.metrics().withColumn("job", F.lit("linreg"))
    log = log_run.metrics().select(
        "set_name",
        F.lit("logreg_cv").alias("job"),
        "n_train",
        "n_test",
        F.lit(None).cast("double").alias("auc"),
        F.col("test_error_rate").alias("test_mse"),
    )
    cols = ["set_name", "job", "n_train", "n_test", "auc", "test_mse"]
    return svm.select(cols).unionByName(lin.select(cols)).unionByName(log.select(cols))


# --------------------------------------------------------------------------- combined descriptor sets


def combined_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Finite good descriptor rows labelled through their metadata line at the same position.

    The label is 1.0 only for the exact token 'm'; a position without a metadata
    data line gets 0.0, as in the written labelled text.
    """
    vectors = finite_desc_vectors(spark, folder)
    labels = number_meta_lines(read_lines(spark, folder, "meta_lines")).select(
        "set_name", "row_id", "token"
    )
    return vectors.join(labels, ["set_name", "row_id"], "left").select(
        "set_name",
        "row_id",
        binary_label(F.col("token"), POSITIVE_TOKEN).alias("label"),
        "features",
    )


def combine_then_svm(
    spark: SparkSession,
    folder: str,
    labelled_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """SVM job on descriptor sets labelled by position; writes labelled lines and models."""
    if labelled_path is not None:
        write_labelled_text(
            combine_lines(read_lines(spark, folder, "desc_lines"), read_lines(spark, folder, "meta_lines")),
            labelled_path,
        )
    path = model_path or scratch_path(spark, "combined-svm-models")
    return evaluate_svm(combined_examples(spark, folder), path)


def combine_then_logreg_cv(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_cv(combined_examples(spark, folder)).metrics()
