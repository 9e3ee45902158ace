"""Model selection experiments for the crop classifier.

Each takes labelled pixels and their unique ``key``. ``max_training_rows`` caps the size of the
random training sample, and None disables sampling. Test sets are never sampled.
"""

import logging
from collections.abc import Sequence
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from cropweave.functions.common import aliased
from cropweave.functions.sampling import SEED
from cropweave.ml.classifiers import (
    IS_TEST,
    IS_TRAIN,
    MAX_TRAINING_ROWS,
    build_crop_classifier,
    fit_classifier,
    fit_tree_nodes,
    materialize_examples,
    with_prediction,
)
from cropweave.ml.elastic_net import LinearModel, compute_moments
from cropweave.ml.forest import LEAF, SOY_THRESHOLD
from cropweave.operators.manifest import MAX_INTERVALS
from cropweave.operators.materialize import collect_small
from cropweave.schema import BANDS, SOY
from cropweave.session import run_concurrently
from cropweave.sources.tables import create_small_df

logger = logging.getLogger(__name__)


def tree_rules(
    labelled: DataFrame,
    key: Sequence[str],
    max_depth: int = 5,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit an interpretable decision tree and return one row per node with exact training counts."""
    classifier = DecisionTreeClassifier(maxDepth=max_depth, seed=SEED)
    rules = [
        (
            node.node_no,
            *(
                (None, None)
                if node.band_no == LEAF
                else (BANDS[node.band_no], node.threshold)
            ),
            int(node.n_rows),
            int(node.n_soy),
            int(node.soy_share > SOY_THRESHOLD),
        )
        for node in sorted(
            fit_tree_nodes(
                classifier, materialize_examples(labelled, key), max_training_rows
            )
        )
    ]
    return create_small_df(
        labelled.sparkSession,
        rules,
        """node_no int, band string, threshold double, n_labelled bigint, n_soy bigint,
        prediction int""",
    )


def with_svm_margin(
    labelled: DataFrame,
    key: Sequence[str],
    max_training_rows: int | None = MAX_TRAINING_ROWS,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Fit an SVM on the train split and return each row's ``split``, ``margin`` and ``prediction``.

    The bands are strongly correlated, so the SVM is fitted on their principal components, where it
    converges in a few dozen iterations. A warning is logged if it reaches ``max_iterations``.
    """
    examples = materialize_examples(labelled, key, [*key, *BANDS])
    train = examples.filter(IS_TRAIN)
    hyperplane = _build_linear_model(np.zeros(len(BANDS)))
    if moments := compute_moments(train, BANDS, "label"):
        axes = _principal_axes(moments.covariance[:-1, :-1])
        projections = {
            f"axis_{i}": _build_linear_model(axis).prediction()
            for i, axis in enumerate(axes)
        }
        projected = train.selectExpr("label", "draw", *aliased(projections))
        classifier = LinearSVC(regParam=0.001, maxIter=max_iterations, tol=1e-4)
        model = fit_classifier(
            classifier, projected, max_training_rows, list(projections)
        )
        if model.summary().totalIterations >= max_iterations:
            logger.warning(
                "The SVM has not converged after %d iterations.", max_iterations
            )
        hyperplane = _build_linear_model(
            model.coefficients.toArray() @ axes, model.intercept
        )
    margins = examples.selectExpr(
        *key, "label", "split", f"{hyperplane.prediction()} AS margin"
    )
    return margins.selectExpr("*", "int(margin > 0) AS prediction")


def band_importance(
    labelled: DataFrame, key: Sequence[str], max_training_rows: int | None = None
) -> DataFrame:
    """Rank the bands by random forest feature importance (normalized decrease in Gini impurity)."""
    examples = materialize_examples(labelled, key)
    model = fit_classifier(build_crop_classifier(), examples, max_training_rows)
    n_train = examples.count()
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(BANDS)
    )
    ranked = sorted(zip(BANDS, importances), key=lambda entry: -entry[1])
    return create_small_df(
        labelled.sparkSession,
        [
            (band, n_train, importance, rank)
            for rank, (band, importance) in enumerate(ranked, 1)
        ],
        "band string, n_train bigint, importance double, place int",
    )


def cross_validate_depth(
    labelled: DataFrame,
    key: Sequence[str],
    depths: Sequence[int],
    n_folds: int = 3,
    group: str = "feature_id",
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return accuracy per depth and fold from k-fold cross-validation grouped by ``group``.

    A separate forest is trained for each depth and fold, with its test fold fully held out.
    """
    spark = labelled.sparkSession
    with_folds = labelled.selectExpr("*", f"pmod({group}, {n_folds}) AS fold")
    examples = materialize_examples(with_folds, key, [*BANDS, "fold"])
    n_test = dict.fromkeys(range(n_folds), 0) | dict(
        examples.groupBy("fold").count().collect()
    )
    n_rows = sum(n_test.values())

    def evaluate_trial(trial: tuple[int, int]) -> float | None:
        depth, fold = trial
        if n_test[fold] in (0, n_rows):
            return None
        train = examples.filter(f"fold != {fold}")
        model = fit_classifier(build_crop_classifier(depth), train, max_training_rows)
        return _count_correct(model, examples.filter(f"fold = {fold}")) / n_test[fold]

    trials = list(product(sorted(depths), range(n_folds)))
    results = dict(
        zip(trials, run_concurrently(spark, evaluate_trial, trials), strict=True)
    )

    def mean_accuracy(depth: int) -> float:
        return fmean(
            [a for (d, _), a in results.items() if d == depth and a is not None] or [0]
        )

    best_depth = max(sorted(depths), key=mean_accuracy)
    return create_small_df(
        spark,
        [
            (
                depth,
                fold,
                n_rows - n_test[fold],
                n_test[fold],
                accuracy,
                depth == best_depth,
            )
            for (depth, fold), accuracy in results.items()
        ],
        "max_depth int, fold int, n_train bigint, n_test bigint, accuracy double, chosen boolean",
    )


def compare_intervals(
    labelled: DataFrame,
    key: Sequence[str],
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a separate forest on the rows of each ``interval_no`` and return its test accuracy."""
    spark = labelled.sparkSession
    examples = materialize_examples(
        labelled, key, [*BANDS, "interval_no"], partition_by="interval_no"
    )
    interval_stats = examples.groupBy("interval_no").agg(
        expr("count(*) AS n_labelled"),
        expr(f"count_if(label = {SOY}) AS n_soy"),
        expr(f"count_if({IS_TEST}) AS n_test"),
    )

    def train_and_test(stats: Row) -> tuple:
        if stats.n_test in (0, stats.n_labelled):
            return (*stats, None, None)
        subset = examples.filter(col("interval_no") == stats.interval_no)
        model = fit_classifier(
            build_crop_classifier(), subset.filter(IS_TRAIN), max_training_rows
        )
        n_correct = _count_correct(model, subset.filter(IS_TEST))
        return (*stats, n_correct, n_correct / stats.n_test)

    intervals = sorted(collect_small(interval_stats, MAX_INTERVALS, "intervals"))
    return create_small_df(
        spark,
        run_concurrently(spark, train_and_test, intervals),
        """interval_no bigint, n_labelled bigint, n_soy bigint, n_test bigint, n_correct bigint,
        accuracy double""",
    )


def _principal_axes(covariance: np.ndarray) -> np.ndarray:
    """Return principal axes with non-negligible variance, rounded to remove summation-order noise."""
    variances, axes = np.linalg.eigh(covariance)
    return axes.T[variances >= 1e-12 * variances.max()].round(9)


def _build_linear_model(weights: np.ndarray, intercept: float = 0.0) -> LinearModel:
    return LinearModel(intercept, dict(zip(BANDS, weights, strict=True)))


def _count_correct(model: Model, examples: DataFrame) -> int:
    return with_prediction(examples, model).filter("prediction = label").count()
