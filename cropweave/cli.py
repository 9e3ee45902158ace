"""Run jobs and predefined queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cropweave.jobs import ingest
from cropweave.jobs.class_maps import describe_class_maps, export_class_maps
from cropweave.jobs.crop_classification import classify_crops
from cropweave.jobs.download import download_scenes
from cropweave.jobs.soy_area import measure_soy_area
from cropweave.jobs.wine_quality import train_from_csv
from cropweave.jobs.word_count import count_words
from cropweave.ml.classifiers import MAX_TRAINING_ROWS
from cropweave.ml.forest import Forest
from cropweave.plans.catalog import QUERIES
from cropweave.session import build_session
from cropweave.sources import raster
from cropweave.sources.archive import open_archive
from cropweave.sources.tables import write_table
from cropweave.streaming import scenes

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

INGEST_JOBS = {
    "scenes": ingest.ingest_scenes,
    "bands": ingest.ingest_band_files,
    "masks": ingest.ingest_masks,
    "wine": ingest.ingest_wine_csv,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cropweave").setLevel(logging.INFO)
    spark = build_session(f"cropweave {args.command}")
    args.run(spark, args).show(args.rows, truncate=60)


def _run_classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download scenes covering the masks, train a random forest on them and classify crops."""
    archive = open_archive(spark, args.archive)
    inputs = (args.masks, args.intervals, archive, args.scenes)
    settings = (args.output, args.any_crs, args.max_training_rows)
    return classify_crops(spark, *inputs, *settings).evaluation.confusion_matrix


def _run_soy_area(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest scenes and masks into a store and report soy hectares per polygon and interval."""
    forest = Forest.from_table(spark.read.parquet(args.forest))
    areas_df = measure_soy_area(spark, args.scenes, args.masks, forest, args.store)
    return write_table(areas_df, args.output)


def _run_download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download scenes covering the masks, skipping any already in the scene directory."""
    archive = open_archive(spark, args.archive)
    log_df = download_scenes(spark, args.masks, args.intervals, archive, args.scenes)
    return log_df.groupBy("status").count().orderBy("status")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a directory of source files into a table and count quarantined records by reason."""
    quarantine_df = INGEST_JOBS[args.kind](spark, args.source, args.output).quarantine
    return quarantine_df.groupBy("reason").count()


def _run_watch_scenes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Watch a directory and append each new scene to a tile table exactly once."""
    scene_stream = scenes.watch_folder(spark, args.scenes)
    scenes.start_scene_ingest(scene_stream, args.output, args.every).awaitTermination()
    return scenes.read_ingested_scenes(spark, args.output).quarantine


def _run_class_maps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify a directory of scenes with a saved random forest and write each map as a GeoTIFF."""
    forest = Forest.from_table(spark.read.parquet(args.forest))
    export_class_maps(raster.inspect_folder(spark, args.scenes), forest, args.output)
    return describe_class_maps(spark, args.output)


def _run_train_wine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and evaluate an elastic net on laboratory CSV files, and log the run."""
    reg_params = (args.alpha, args.l1_ratio)
    return train_from_csv(
        spark, args.source, *reg_params, args.tracking, args.experiment
    )


def _run_count_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count words in text files and save the counts as text."""
    return count_words(spark, args.source, args.output).orderBy("n", ascending=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory containing the standard tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    return write_table(result_df, args.output) if args.output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cropweave", description=__doc__)
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    output_help = "a folder that does not exist yet"
    scenes_help = "the folder of GeoTIFF scenes"
    download_options = {
        "masks": "the folder of GeoJSON masks",
        "archive": "the archive's HTTP address, with any login in ~/.netrc, or a mirror folder",
        "scenes": scenes_help,
    }
    classify_parser = add_command(
        "classify", _run_classify, **download_options, output=output_help
    )
    classify_parser.add_argument(
        "--any-crs", action="store_true", help="also label UTM and other scenes"
    )
    classify_parser.add_argument(
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        help="fit the forest to a sample of about so many pixels; 0 for all",
    )
    for subparser in (
        classify_parser,
        add_command("download", _run_download, **download_options),
    ):
        subparser.add_argument(
            "--intervals", required=True, type=int, nargs="+", metavar="NUMBER"
        )

    subparser = add_command(
        "ingest",
        _run_ingest,
        source="the folder of delivered files",
        output=output_help,
    )
    subparser.add_argument("kind", choices=INGEST_JOBS)

    subparser = add_command(
        "watch-scenes",
        _run_watch_scenes,
        scenes=scenes_help,
        output="the stream's folder",
    )
    subparser.add_argument(
        "--every", help="such as '1 minute'; without it, stop when up to date"
    )

    add_command(
        "class-maps",
        _run_class_maps,
        scenes=scenes_help,
        forest="its node table",
        output=output_help,
    )
    add_command(
        "soy-area",
        _run_soy_area,
        scenes="a GeoTIFF scene or a folder of them",
        masks="a GeoJSON mask or a folder of them",
        forest="its node table",
        store="the folder that keeps the tiles and polygons of all runs",
        output=output_help,
    )
    add_command(
        "count-words",
        _run_count_words,
        source="a text file or a folder of them",
        output=output_help,
    )

    subparser = add_command(
        "train-wine",
        _run_train_wine,
        source="CSV files",
        tracking="the folder of all runs",
    )
    subparser.add_argument(
        "--alpha", required=True, type=float, help="the strength of the penalty"
    )
    subparser.add_argument(
        "--l1-ratio", required=True, type=float, help="its lasso share, 0 to 1"
    )
    subparser.add_argument("--experiment", default="default")

    subparser = add_command("query", _run_query, tables="the folder of Parquet tables")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    subparser.add_argument("--output", help=f"{output_help}, for the whole result")
    return parser
