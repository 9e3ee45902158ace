"""Reproducible training of Spark ML classifiers on labelled pixels."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from cropweave.functions.sampling import SEED, random_split, uniform
from cropweave.ml.forest import LEAF, Forest
from cropweave.operators.materialize import cached, materialize_parquet
from cropweave.schema import BANDS, CLASSES, SOY
from cropweave.session import new_work_path

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
# Approximate cap on the training sample size, which still gives thousands of rows per tree leaf.
# Counting, evaluation and scoring always use all rows.
MAX_TRAINING_ROWS = 100_000

# The partition count depends only on the row count, so the model is independent of the cluster.
_MIN_ROWS_PER_TASK = 12_000
_MAX_ROWS_PER_TASK = 1_000_000
_PREFERRED_TASKS = 8


class FittedNode(NamedTuple):
    """A node of a fitted tree, with the number of training pixels that reached it."""

    tree_no: int
    node_no: int
    band_no: int
    threshold: float
    n_rows: float
    n_soy: float

    @property
    def soy_share(self) -> float:
        return self.n_soy / self.n_rows if self.n_rows else 0.5


def materialize_examples(
    labelled_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] = BANDS,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize labelled rows as a table of ``label``, the given columns, ``split`` and ``draw``.

    ``split`` is 'test' for a random 20% of rows and 'train' otherwise. ``draw`` is a uniform random
    number from 0 to 1, used for sampling and sorting. Both are derived deterministically from the
    row's unique ``key``.
    """
    sampling_exprs = (
        f"{random_split(key)} AS split",
        f"{uniform(key, SEED + 1)} AS draw",
    )
    return materialize_parquet(
        labelled_df.selectExpr("label", *columns, *sampling_exprs),
        "examples",
        partition_by,
    )


def feature_vector(columns: Sequence[str] = BANDS) -> Column:
    """Assemble the columns into a Spark ML vector named ``features``."""
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


def as_training_rows(
    labelled_df: DataFrame,
    columns: Sequence[str] = BANDS,
    classes: Sequence[int] = CLASSES,
) -> DataFrame:
    """Select ``label``, encoded as its index in ``classes``, and the ``features`` vector."""
    # Class metadata saves Spark ML a scan and preserves all classes even if the data has only one.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    label_index = array_position(lit(list(classes)), col("label")) - 1.0
    return labelled_df.select(
        label_index.alias("label", metadata=metadata), feature_vector(columns)
    )


def fit_classifier(
    classifier: Estimator,
    examples: DataFrame,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
    columns: Sequence[str] = BANDS,
    classes: Sequence[int] = CLASSES,
) -> Model | None:
    """Fit a Spark ML classifier to rows from :func:`materialize_examples`; return None if empty.

    Inputs larger than ``max_training_rows`` are randomly downsampled to about that size; None
    disables the limit. Spark ML seeds its sampling per partition, so rows are partitioned and
    sorted by ``draw``. The same input then gives the same model on any cluster and after any retry.
    """
    n_examples = examples.count()
    if not n_examples:
        return None
    n_rows = min(n_examples, max_training_rows or n_examples)
    n_partitions = max(
        min(n_rows // _MIN_ROWS_PER_TASK, _PREFERRED_TASKS),
        n_rows // _MAX_ROWS_PER_TASK + 1,
    )
    sample_df = examples.filter(col("draw") < n_rows / n_examples).select(
        "draw", "label", *columns
    )
    sorted_df = sample_df.repartition(n_partitions, "draw").sortWithinPartitions("draw")
    # Cache the vectors because Spark ML scans its input several times. DISK_ONLY leaves memory
    # free for Spark ML's own copy of the training data.
    with cached(
        as_training_rows(sorted_df, columns, classes), StorageLevel.DISK_ONLY
    ) as train_df:
        return classifier.fit(train_df)


def with_prediction(
    rows: DataFrame,
    model: Model,
    columns: Sequence[str] = BANDS,
    classes: Sequence[int] = CLASSES,
) -> DataFrame:
    """Add the predicted class as ``prediction``, using a model from :func:`fit_classifier`."""
    scored_df = model.transform(rows.select("*", feature_vector(columns)))
    predicted_class = lit(list(classes))[col("prediction").cast("int")]
    return scored_df.select(*rows.columns, predicted_class.alias("prediction"))


def build_crop_classifier(max_depth: int = 5) -> RandomForestClassifier:
    """Build the default crop classifier: a 20-tree random forest using Gini impurity."""
    return RandomForestClassifier(
        numTrees=20, maxDepth=max_depth, impurity="gini", seed=SEED
    )


def fit_tree_nodes(
    classifier: Estimator, examples: DataFrame, max_training_rows: int | None
) -> list[FittedNode]:
    """Fit a tree or forest to classify soy and return its nodes, numbered from 1 in each tree."""
    model = fit_classifier(classifier, examples, max_training_rows)
    if model is None:
        return []
    # PySpark only exposes tree nodes through the saved model files.
    spark = examples.sparkSession
    model_dir = new_work_path(spark, "trees")
    model.write().save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data")
    is_forest = "nodeData" in nodes_df.columns
    nodes_df = nodes_df.selectExpr(
        *(("treeID", "nodeData.*") if is_forest else ("0 AS treeID", "*"))
    )
    nodes_by_id = {
        (row["treeID"], row["id"]): row for row in nodes_df.toArrow().to_pylist()
    }

    def walk(tree_no: int, node_id: int, node_no: int) -> Iterator[FittedNode]:
        row = nodes_by_id[tree_no, node_id]
        counts = (sum(row["impurityStats"]), row["impurityStats"][SOY])
        if row["leftChild"] < 0:
            yield FittedNode(tree_no, node_no, LEAF, 0.0, *counts)
            return
        threshold = row["split"]["leftCategoriesOrThreshold"][0]
        yield FittedNode(
            tree_no, node_no, row["split"]["featureIndex"], threshold, *counts
        )
        yield from walk(tree_no, row["leftChild"], 2 * node_no)
        yield from walk(tree_no, row["rightChild"], 2 * node_no + 1)

    tree_numbers = sorted({tree_no for tree_no, _ in nodes_by_id})
    return [node for tree_no in tree_numbers for node in walk(tree_no, 0, 1)]


def fit_forest(
    examples: DataFrame, max_training_rows: int | None = MAX_TRAINING_ROWS
) -> Forest | None:
    """Fit the default crop classifier for whole-tile scoring; return None for empty input."""
    nodes = fit_tree_nodes(build_crop_classifier(), examples, max_training_rows)
    return Forest.from_rows(nodes) if nodes else None
