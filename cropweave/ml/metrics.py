"""Evaluation metrics. Each is a grouped aggregate, so one pass can evaluate many models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, expr

from cropweave.operators.materialize import checkpoint_frame
from cropweave.schema import CLASSES, SOY

_SCORE_BUCKETS = 1024


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and soy precision, recall and F1 from ``label`` and ``prediction``."""
    counts = predictions.groupBy(*by).agg(
        expr("count(*) AS n_labelled"),
        expr("count_if(label = prediction) AS n_correct"),
        expr(f"count_if(label = {SOY}) AS n_soy"),
        expr(f"count_if(prediction = {SOY}) AS n_predicted"),
        expr(f"count_if(label = {SOY} AND prediction = {SOY}) AS n_hits"),
    )
    return counts.selectExpr(
        *by,
        "n_labelled",
        "try_divide(n_correct, n_labelled) AS accuracy",
        "try_divide(n_hits, n_predicted) AS soy_precision",
        "try_divide(n_hits, n_soy) AS soy_recall",
        "try_divide(2 * n_hits, n_predicted + n_soy) AS soy_f1",
    )


def confusion_table(
    predictions: DataFrame, weight: str = "1", classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Build a confusion matrix of sorted prediction rows by label columns. Empty cells are null."""
    pivoted = predictions.groupBy("prediction").pivot("label", list(classes))
    names = [f"label_{label}" for label in classes]
    return (
        pivoted.agg(expr(f"sum({weight})"))
        .toDF("prediction", *names)
        .orderBy("prediction")
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC curve and AUC from ``label`` and a ``score`` between 0 and 1.

    Cumulative sums are computed within a fixed number of score buckets and then offset by the
    totals of the higher buckets, so the unpartitioned window processes only one row per bucket.
    """
    is_soy = col("label") == SOY
    points = checkpoint_frame(
        scored.groupBy("score")
        .agg(count_if(is_soy).alias("soy"), count_if(~is_soy).alias("other"))
        .selectExpr("*", "1 AS points", f"floor(score * {_SCORE_BUCKETS}) AS bucket")
    )
    count_cols = ("points", "soy", "other")
    window = Window.orderBy(desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        points.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "bucket",
            *(F.sum(name).over(window).alias(f"{name}_above") for name in count_cols),
        )
    )

    def cumulative_sum(name: str) -> str:
        bucket_sum = f"sum({name}) OVER (PARTITION BY bucket ORDER BY score DESC)"
        return f"coalesce({name}_above, 0) + {bucket_sum}"

    curve = points.join(broadcast(offsets), "bucket").selectExpr(
        f"int({cumulative_sum('points')}) AS place",
        "score AS threshold",
        f"{cumulative_sum('soy')} AS true_positives",
        f"{cumulative_sum('other')} AS false_positives",
        "soy",
        "other",
    )
    auc = curve.selectExpr(
        "try_divide(sum(other * (true_positives - soy / 2)), double(sum(soy)) * sum(other))"
    )
    return curve.drop("soy", "other").withColumn("auc", auc.scalar())


def regression_report(
    predictions: DataFrame,
    target: str,
    by: Sequence[str] = (),
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_test``, ``rmse``, ``mae`` and ``r2``. ``r2`` is null for a constant target."""
    error = f"({target} - {prediction})"
    return predictions.groupBy(*by).agg(
        expr("count(*) AS n_test"),
        expr(f"sqrt(avg({error} * {error})) AS rmse"),
        expr(f"avg(abs({error})) AS mae"),
        expr(f"1 - try_divide(avg({error} * {error}), var_pop({target})) AS r2"),
    )
