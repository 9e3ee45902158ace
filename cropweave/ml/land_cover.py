"""A multiclass random forest whose classes are inferred from the land cover labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cropweave.ml import classifiers
from cropweave.ml.classifiers import IS_TRAIN, MAX_TRAINING_ROWS
from cropweave.ml.evaluation import Evaluation, evaluate
from cropweave.ml.stages import build_tile_model
from cropweave.operators.materialize import collect_small

# Larger than any land cover legend. Labels of higher cardinality are likely IDs and are rejected.
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class LandCoverModel:
    """A fitted pipeline for raw tiles (None if there were no training rows) and its evaluation."""

    pipeline: PipelineModel | None
    evaluation: Evaluation

    def save(self, output_dir: str) -> None:
        """Save the evaluation, and the pipeline (if any) to ``model`` for ``PipelineModel.load``."""
        self.evaluation.save(output_dir)
        if self.pipeline:
            self.pipeline.save(f"{output_dir}/model")


def train_land_cover_model(
    labelled: DataFrame,
    key: Sequence[str],
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> LandCoverModel:
    """Train and evaluate on an 80/20 train/test split. Each distinct integer ``label`` is a class.

    A training set larger than ``max_training_rows`` is downsampled to approximately that size.
    """
    examples = classifiers.materialize_examples(labelled, key)
    labels = collect_small(examples.select("label").distinct(), MAX_CLASSES, "classes")
    classes = sorted(label for (label,) in labels)
    forest = classifiers.fit_classifier(
        classifiers.build_crop_classifier(),
        examples.filter(IS_TRAIN),
        max_training_rows,
        classes=classes,
    )
    if forest is None:
        return LandCoverModel(None, evaluate(examples, None, classes=()))
    predict = partial(classifiers.with_prediction, model=forest, classes=classes)
    return LandCoverModel(
        build_tile_model(forest, classes), evaluate(examples, predict, classes)
    )
