"""Input readers shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from cropweave.ml.forest import Forest
from cropweave.operators.labelling import classified_shapes, labelled_pixels
from cropweave.sources.tables import read_table


def read_tiles_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raster tiles and the labelled fields."""
    return read_table(spark, data_dir, "raster_tiles"), read_table(
        spark, data_dir, "field_labels"
    )


def read_labelled_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pixels inside features of class 0 or 1, with their label and bands."""
    return labelled_pixels(*read_tiles_and_features(spark, data_dir))


def read_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the saved random forest crop classifier."""
    return Forest.from_table(read_table(spark, data_dir, "forest_nodes"))


def read_all_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the archive and regional tiles on their common columns."""
    regional = read_table(spark, data_dir, "regional_tiles")
    return regional.union(
        read_table(spark, data_dir, "raster_tiles").select(*regional.columns)
    )


def read_all_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and regional features that have a class, with the class as ``label``."""
    regional = read_table(spark, data_dir, "regional_labels")
    return classified_shapes(
        regional.union(read_table(spark, data_dir, "field_labels"))
    )
