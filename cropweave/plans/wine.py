"""Queries on the wine quality model and its training run log."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions.sampling import md5_split
from cropweave.jobs.wine_quality import IS_COMPLETE, IS_RATED, compare_penalties
from cropweave.ml.elastic_net import LinearModel, Penalty, compute_moments
from cropweave.ml.metrics import regression_report
from cropweave.operators.materialize import checkpoint_frame
from cropweave.schema import WINE_FEATURES
from cropweave.session import new_work_path
from cropweave.sources.run_log import summarise_runs
from cropweave.sources.tables import read_table, create_small_df

STANDARD_PENALTY = Penalty(alpha=0.02, l1_ratio=0.5)
GRID_ALPHAS = (0.005, 0.02, 0.1, 0.3)
GRID_L1_RATIOS = (0.1, 0.5, 0.9)
N_BEST_RUNS = 3


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all rated samples and return its feature coefficients and intercept."""
    rated = read_table(spark, data_dir, "wine_samples").filter(IS_RATED)
    terms = []
    if moments := compute_moments(rated, WINE_FEATURES, "quality"):
        model = moments.fit(STANDARD_PENALTY)
        coefficients = model.weights | {"intercept": model.intercept}
        terms = [(term, value, moments.n_rows) for term, value in coefficients.items()]
    return create_small_df(
        spark, terms, "term string, coefficient double, n_train bigint"
    )


def elastic_net_grid(
    spark: SparkSession, data_dir: str, tracking_folder: str | None = None
) -> DataFrame:
    """Grid-search twelve penalties, logging each as a separate run, and return the test errors."""
    penalties = [Penalty(*pair) for pair in product(GRID_ALPHAS, GRID_L1_RATIOS)]
    folder = tracking_folder or new_work_path(spark, "tracking")
    return compare_penalties(_split_samples(spark, data_dir), penalties, folder).drop(
        "run_id"
    )


def untasted_wine_scoring(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then score the unrated samples with complete features."""
    samples = read_table(spark, data_dir, "wine_samples")
    moments = compute_moments(samples.filter(IS_RATED), WINE_FEATURES, "quality")
    if moments is None:
        schema = "sample_id bigint, winery_id bigint, predicted_quality double"
        return create_small_df(spark, [], schema)
    folder = model_folder or new_work_path(spark, "wine-model")
    moments.fit(STANDARD_PENALTY).save(spark, folder)
    prediction = LinearModel.load(spark, folder).prediction()
    return (
        samples.filter(f"{IS_COMPLETE} AND quality IS NULL")
        .selectExpr("sample_id", "winery_id", f"{prediction} AS predicted_quality")
        .distinct()
    )


def regression_error_by_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single model on the training split and return its test error per winery."""
    samples = _split_samples(spark, data_dir)
    moments = compute_moments(
        samples.filter("split = 'train'"), WINE_FEATURES, "quality"
    )
    if moments is None:
        return create_small_df(
            spark, [], "winery_id bigint, n_test bigint, rmse double, mae double"
        )
    predictions = samples.filter("split = 'test' AND winery_id IS NOT NULL").selectExpr(
        "winery_id",
        "quality",
        f"{moments.fit(STANDARD_PENALTY).prediction()} AS prediction",
    )
    return regression_report(predictions, "quality", by=["winery_id"]).drop("r2")


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training run with its parameters, metrics and model path."""
    return summarise_runs(read_table(spark, data_dir, "run_log"))


def best_runs_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three saved models with the lowest test RMSE in each experiment."""
    columns = ["experiment", "run_id", "rmse", "model_path"]
    eligible_runs = checkpoint_frame(
        run_log_summary(spark, data_dir).select(*columns).dropna()
    )
    run_counts = eligible_runs.groupBy("experiment").agg(expr("count(*) AS n_runs"))
    # Spark also applies the limit map-side, so a task shuffles at most three rows per experiment.
    rank_expr = "row_number() OVER (PARTITION BY experiment ORDER BY rmse, run_id)"
    return (
        eligible_runs.selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {N_BEST_RUNS}")
        .join(run_counts, "experiment")
        .select("experiment", "place", "run_id", "rmse", "model_path", "n_runs")
    )


def _split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = read_table(spark, data_dir, "wine_samples").filter(IS_RATED)
    return rated.selectExpr("*", f"{md5_split('sample_id')} AS split")
