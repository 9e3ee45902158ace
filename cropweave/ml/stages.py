"""Spark ML transformers for pipelines that take raw tiles and can be saved and loaded whole."""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from cropweave.operators.tiles import assemble_tiles, drop_nodata, explode_tiles
from cropweave.schema import BANDS, CLASSES


class _ParamsOnlyStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers whose only state is their params."""


class TileExploder(_ParamsOnlyStage, HasInputCols):
    """Explodes tiles into one row per pixel, with one column per band and null for nodata.

    Unselected standard bands are dropped. All other columns are repeated for each pixel.
    """

    def __init__(self, bands: Sequence[str] = BANDS):
        super().__init__()
        self._set(inputCols=list(bands))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bands = self.getInputCols()
        return explode_tiles(dataset, dataset.drop(*bands, *BANDS).columns, bands)


class NoDataFilter(_ParamsOnlyStage, HasInputCols):
    """Drops pixel rows in which any input column is null or NaN."""

    def __init__(self, columns: Sequence[str] = BANDS):
        super().__init__()
        self._set(inputCols=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_nodata(dataset, self.getInputCols())


class ClassDecoder(_ParamsOnlyStage):
    """Maps a classifier's ``prediction`` index to its class code and adds ``confidence``."""

    classes = Param(
        Params._dummy(), "classes", "the classes' codes", TypeConverters.toListInt
    )

    def __init__(self, classes: Sequence[int] = CLASSES):
        super().__init__()
        self._set(classes=list(classes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        class_code = lit(self.getOrDefault(self.classes))[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
        return dataset.withColumns({"prediction": class_code, "confidence": confidence})


def build_tile_model(
    classifier: Model, classes: Sequence[int] = CLASSES
) -> PipelineModel:
    """Wrap a fitted eight-band classifier in a pipeline from raw tiles to classified pixels."""
    assembler = VectorAssembler(inputCols=list(BANDS), outputCol="features")
    stages = [
        TileExploder(),
        NoDataFilter(),
        assembler,
        classifier,
        ClassDecoder(classes),
    ]
    return PipelineModel(stages)


def classify_tiles(
    tiles: DataFrame, model: Model, key: Sequence[str] = ("tile_id",)
) -> DataFrame:
    """Apply a :func:`build_tile_model` model and return ``n_scored`` and ``prediction`` per tile.

    For a soy forest, a faster alternative that avoids the shuffle is
    :func:`cropweave.ml.forest.score_tiles`.
    """
    join_keys = [*key, "n_cols", "n_rows"]
    classified = assemble_tiles(model.transform(tiles), key, ["prediction"])
    return (
        tiles.select(*join_keys)
        .join(classified, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(n_filled, 0) AS n_scored",
            "coalesce(prediction, array_repeat(int(NULL), n_cols * n_rows)) AS prediction",
        )
    )
