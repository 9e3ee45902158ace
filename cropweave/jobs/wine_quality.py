"""Predict a wine's quality score from its laboratory measurements."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropweave.functions.common import all_of, is_finite
from cropweave.functions.sampling import md5_split
from cropweave.jobs.ingest import ingest_wine_csv
from cropweave.ml.elastic_net import Penalty, compute_moments
from cropweave.ml.metrics import regression_report
from cropweave.schema import WINE_FEATURES
from cropweave.sources.run_log import Run, log_runs
from cropweave.sources.tables import create_small_df
from cropweave.sources.wine_csv import HIGHEST_MARK, LOWEST_MARK

logger = logging.getLogger(__name__)

IS_COMPLETE = all_of(map(is_finite, WINE_FEATURES))
IS_RATED = f"{IS_COMPLETE} AND quality BETWEEN {LOWEST_MARK} AND {HIGHEST_MARK}"
METRICS = ("rmse", "mae", "r2")

_RESULT_SCHEMA = """alpha double, l1_ratio double, n_train bigint, n_test bigint,
    rmse double, mae double, r2 double, run_id string"""


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    alpha: float,
    l1_ratio: float,
    tracking_folder: str,
    experiment: str = "default",
) -> DataFrame:
    """Fit and evaluate one elastic net using a 75/25 train/test split of the valid CSV rows.

    Parsed and rejected rows are saved under ``<tracking_folder>/inputs``. See
    :func:`compare_penalties` for the other outputs.
    """
    inputs_path = f"{tracking_folder}/inputs/{uuid.uuid4().hex}"
    valid_rows = ingest_wine_csv(spark, csv_path, inputs_path).table
    samples = valid_rows.selectExpr(
        "*", md5_split("concat(path, ':', line_no)") + " AS split"
    )
    return compare_penalties(
        samples, [Penalty(alpha, l1_ratio)], tracking_folder, experiment
    )


def compare_penalties(
    samples: DataFrame,
    penalties: Sequence[Penalty],
    tracking_folder: str,
    experiment: str = "default",
) -> DataFrame:
    """Fit and evaluate one model per penalty, in a single pass over each ``split`` (train, test).

    Each penalty is logged as a run: its model is saved to ``<tracking_folder>/runs/<run_id>/model``
    and its entries appended to ``<tracking_folder>/run_log``. Metrics are null if a split is empty.
    """
    spark = samples.sparkSession
    moments = compute_moments(
        samples.filter("split = 'train'"), WINE_FEATURES, "quality"
    )
    test = samples.filter("split = 'test'")
    if moments:
        models = [moments.fit(penalty) for penalty in penalties]
        prediction_sql = ", ".join(model.prediction() for model in models)
        scored = test.selectExpr(
            "*", f"posexplode(array({prediction_sql})) AS (i, prediction)"
        )
        reports = {
            row.i: row for row in regression_report(scored, "quality", ["i"]).collect()
        }
        n_train, n_test = moments.n_rows, reports[0].n_test if reports else 0
    else:
        models, reports, n_train, n_test = [], {}, 0, test.count()

    runs = []
    for i, penalty in enumerate(penalties):
        metrics = {name: reports[i][name] if reports else None for name in METRICS}
        run = Run(experiment, params=penalty._asdict(), metrics=metrics)
        if models:
            run.artifacts = {"model": f"{tracking_folder}/runs/{run.run_id}/model"}
            models[i].save(spark, run.artifacts["model"])
        logger.info("Run %s with %s: %s", run.run_id, penalty, metrics)
        runs.append(run)
    log_runs(spark, runs, f"{tracking_folder}/run_log")
    results = [
        (*run.params.values(), n_train, n_test, *run.metrics.values(), run.run_id)
        for run in runs
    ]
    return create_small_df(spark, results, _RESULT_SCHEMA)
