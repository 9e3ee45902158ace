"""Queries that train models on the imagery."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession

from cropweave.ml import studies
from cropweave.ml.classifiers import as_training_rows
from cropweave.ml.clustering import k_means
from cropweave.ml.crop_model import train_crop_model
from cropweave.ml.forest import Forest, score_tiles
from cropweave.ml.season import LOCATION_KEY, build_season_map
from cropweave.ml.stages import classify_tiles, build_tile_model
from cropweave.ml.zonal import class_tiles_within
from cropweave.operators.composites import SEASON_METRICS
from cropweave.operators.labelling import LABELLED_KEY
from cropweave.operators.materialize import materialize_parquet
from cropweave.operators.tiles import clear_pixels
from cropweave.plans.inputs import read_labelled_pixels, read_tiles_and_features
from cropweave.schema import BANDS, CLASSES, REFLECTANCE_BANDS
from cropweave.session import new_work_path
from cropweave.sources.tables import read_table, create_small_df

CANDIDATE_DEPTHS = (3, 5, 8)
SPECTRAL_CLASSES = 6


def scene_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the crop model, save it with its evaluation to ``output``, and classify every tile."""
    scored = score_tiles(*_read_tiles_and_train_forest(spark, data_dir, output))
    return scored.select("tile_id", "n_cols", "n_rows", "n_scored", "prediction")


def municipality_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the crop model, then classify the valid pixels inside each municipality."""
    tiles, forest = _read_tiles_and_train_forest(spark, data_dir, output)
    scored = class_tiles_within(
        tiles, read_table(spark, data_dir, "municipalities"), forest
    )
    return scored.select(
        "zone_id", "tile_id", "zone_name", "n_scored", "prediction", "n_soy"
    )


def season_crop_map_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one soy map for the season from each pixel location's reflectance statistics.

    Writes the forest's evaluation on a 20% holdout of the labelled locations to ``output``.
    """
    season_map, evaluation = build_season_map(*read_tiles_and_features(spark, data_dir))
    evaluation.save(output or new_work_path(spark, "season-model"))
    metrics_expr = f"array({', '.join(SEASON_METRICS)}) AS metrics"
    return season_map.selectExpr(
        *LOCATION_KEY, "n_clear", metrics_expr, "n_labels", "prediction"
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an interpretable soy vs. non-soy decision tree and return one row per node."""
    return studies.tree_rules(read_labelled_pixels(spark, data_dir), LABELLED_KEY)


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and return its margin and predicted class for every labelled pixel."""
    return studies.with_svm_margin(read_labelled_pixels(spark, data_dir), LABELLED_KEY)


def naive_bayes_class_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Gaussian naive Bayes baseline crop map; empty unless both classes are labelled."""
    # Materialize so that each action, here or in Spark ML, does not repeat the band-mask shuffle.
    labelled = materialize_parquet(
        read_labelled_pixels(spark, data_dir).select("label", *BANDS), "examples"
    )
    train_df = as_training_rows(labelled)
    model = (
        None if train_df.isEmpty() else NaiveBayes(modelType="gaussian").fit(train_df)
    )
    if model is None or model.numClasses < len(CLASSES):
        schema = "tile_id bigint, n_cols int, n_rows int, n_scored int, prediction array<int>"
        return create_small_df(spark, [], schema)
    return classify_tiles(
        read_table(spark, data_dir, "raster_tiles"), build_tile_model(model)
    )


def forest_band_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bands by their feature importance in the crop model."""
    return studies.band_importance(read_labelled_pixels(spark, data_dir), LABELLED_KEY)


def forest_field_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth with cross-validation grouped by field."""
    labelled = read_labelled_pixels(spark, data_dir)
    return studies.cross_validate_depth(labelled, LABELLED_KEY, CANDIDATE_DEPTHS)


def forest_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest per interval and report its accuracy, to find the best time to map soy."""
    return studies.compare_intervals(
        read_labelled_pixels(spark, data_dir), LABELLED_KEY
    )


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clear pixels into six spectral classes with k-means, for unlabelled areas."""
    clear_df = clear_pixels(read_table(spark, data_dir, "raster_tiles"))
    clusters = k_means(clear_df, REFLECTANCE_BANDS, SPECTRAL_CLASSES)
    return create_small_df(
        spark,
        [
            (i, cluster.centre, cluster.n_rows, cluster.sse)
            for i, cluster in enumerate(clusters)
        ],
        "cluster_no int, centre array<double>, n_pixels bigint, sse double",
    )


def _read_tiles_and_train_forest(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, Forest]:
    """Train and save the crop model, then return the tiles to classify and the trained forest.

    Both are empty if there are no training rows.
    """
    model = train_crop_model(read_labelled_pixels(spark, data_dir), LABELLED_KEY)
    model.save(output or new_work_path(spark, "crop-model"))
    tiles = read_table(spark, data_dir, "raster_tiles")
    return (
        (tiles, model.forest)
        if model.forest
        else (tiles.filter("false"), Forest(trees=()))
    )
