"""Seasonal soy classification from each location's reflectance statistics over the season."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import pixels
from cropweave.ml import classifiers
from cropweave.ml.classifiers import IS_TRAIN, MAX_TRAINING_ROWS
from cropweave.ml.evaluation import Evaluation, evaluate
from cropweave.operators.composites import SEASON_METRICS, season_metrics
from cropweave.operators.deliveries import get_current_tiles
from cropweave.operators.labelling import training_shapes
from cropweave.operators.materialize import prepare_join_side, materialize_parquet
from cropweave.operators.overlay import current_masks, masked_pixels
from cropweave.operators.tiles import read_bands
from cropweave.schema import PIXEL_INDEX_COLUMNS, WINDOW_KEY

LOCATION_KEY = [*WINDOW_KEY, *PIXEL_INDEX_COLUMNS]


class SeasonMap(NamedTuple):
    """Classified locations (empty if there were no training rows) and the model's evaluation."""

    places: DataFrame
    evaluation: Evaluation


def build_season_map(
    tiles: DataFrame,
    features: DataFrame,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> SeasonMap:
    """Classify every location with a clear pixel in a current tile, using ``SEASON_METRICS``.

    A location yields one example per labelled feature that contains one of its clear pixels;
    ``n_labels`` counts these. The forest is trained on 80 percent of the examples, downsampled to
    approximately ``max_training_rows`` if they exceed that limit.
    """
    locations = materialize_parquet(
        season_metrics(get_current_tiles(tiles)), "season-metrics"
    )
    masked = masked_pixels(tiles, current_masks(tiles, training_shapes(features)))
    clear_pixels = read_bands(masked, [*WINDOW_KEY, "feature_id", "label"]).filter(
        pixels.IS_CLEAR
    )
    labels = materialize_parquet(
        clear_pixels.select(*LOCATION_KEY, "feature_id", "label").distinct(),
        "labelled-places",
    )
    labelled = locations.join(prepare_join_side(labels), LOCATION_KEY)
    examples = classifiers.materialize_examples(
        labelled, [*LOCATION_KEY, "feature_id"], SEASON_METRICS
    )
    forest = classifiers.fit_classifier(
        classifiers.build_crop_classifier(),
        examples.filter(IS_TRAIN),
        max_training_rows,
        SEASON_METRICS,
    )

    counts = labels.groupBy(*LOCATION_KEY).agg(expr("int(count(*)) AS n_labels"))
    with_counts = locations.join(
        prepare_join_side(counts), LOCATION_KEY, "left"
    ).fillna({"n_labels": 0})
    if forest is None:
        empty_predictions = with_counts.selectExpr("*", "0 AS prediction").filter(
            "false"
        )
        return SeasonMap(empty_predictions, evaluate(examples, None))
    predict = partial(classifiers.with_prediction, model=forest, columns=SEASON_METRICS)
    return SeasonMap(predict(with_counts), evaluate(examples, predict))
