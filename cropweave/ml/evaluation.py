"""Classifier evaluation on a held-out test set."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cropweave.ml.classifiers import IS_TEST
from cropweave.ml.metrics import confusion_table
from cropweave.schema import CLASSES
from cropweave.sources.tables import create_small_df, write_table

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = (
    "label int, prediction int, label_rows bigint, n_test bigint, accuracy double"
)


@dataclass(frozen=True)
class Evaluation:
    """Classifier metrics. ``accuracy`` is None if there is no classifier or the test set is empty.

    ``counts`` has one row per (label, prediction) pair, with the label's row count across both
    splits, the pair's test row count, and the overall accuracy.
    """

    classes: tuple[int, ...]
    accuracy: float | None
    counts: DataFrame

    @property
    def confusion_matrix(self) -> DataFrame:
        """The test counts with sorted predictions as rows and labels as columns."""
        return confusion_table(self.counts.filter("n_test > 0"), "n_test", self.classes)

    def save(self, output_dir: str) -> None:
        """Write the ``evaluation`` and ``confusion_matrix`` tables."""
        write_table(self.counts, f"{output_dir}/evaluation")
        write_table(self.confusion_matrix, f"{output_dir}/confusion_matrix")


def evaluate(
    examples: DataFrame,
    predict: Callable[[DataFrame], DataFrame] | None,
    classes: Sequence[int] = CLASSES,
) -> Evaluation:
    """Score the test set, compute confusion counts and log the accuracy.

    ``predict``, if given, must add a ``prediction`` column.
    """
    results_df = examples.selectExpr("label", "int(NULL) AS prediction")
    if predict:
        results_df = results_df.union(
            predict(examples.filter(IS_TEST)).select("label", "prediction")
        )
    label_counts, confusion = Counter(), Counter()
    for label, prediction, n in (
        results_df.groupBy("label", "prediction").count().collect()
    ):
        if prediction is None:
            label_counts[label] = n
        else:
            confusion[label, prediction] = n

    n_correct = sum(confusion[label, label] for label in classes)
    accuracy = n_correct / confusion.total() if confusion else None
    logger.info("Accuracy on %d held-out rows: %s", confusion.total(), accuracy)
    rows = [
        (label, prediction, label_counts[label], confusion[label, prediction], accuracy)
        for label in classes
        for prediction in classes
    ]
    counts_df = create_small_df(examples.sparkSession, rows, _COUNTS_SCHEMA).coalesce(1)
    return Evaluation(tuple(classes), accuracy, counts_df)
