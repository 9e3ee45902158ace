"""Training and evaluation of the crop random forest on a train/test split of labelled pixels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cropweave.ml.classifiers import (
    IS_TRAIN,
    MAX_TRAINING_ROWS,
    fit_forest,
    materialize_examples,
)
from cropweave.ml.evaluation import Evaluation, evaluate
from cropweave.ml.forest import Forest, predict_pixel_class
from cropweave.sources.tables import write_table


@dataclass(frozen=True)
class CropModel:
    """A trained forest (None if the training set was empty) and its test set evaluation."""

    forest: Forest | None
    evaluation: Evaluation

    def save(self, output_dir: str) -> None:
        """Write the evaluation and, if a forest was trained, the ``forest_nodes`` table."""
        self.evaluation.save(output_dir)
        if self.forest:
            nodes_df = self.forest.to_table(self.evaluation.counts.sparkSession)
            write_table(nodes_df.coalesce(1), f"{output_dir}/forest_nodes")


def train_crop_model(
    labelled_df: DataFrame,
    key: Sequence[str],
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> CropModel:
    """Train and evaluate on a random 80/20 split. ``key`` must uniquely identify each row.

    A training set larger than ``max_training_rows`` is downsampled to about that size.
    """
    examples = materialize_examples(labelled_df, key)
    forest = fit_forest(examples.filter(IS_TRAIN), max_training_rows)

    def predict(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", predict_pixel_class(forest))

    return CropModel(forest, evaluate(examples, predict if forest else None))
