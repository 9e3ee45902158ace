"""Restartable download of the scenes covering a set of polygons.

Progress is tracked in the scene folder itself. A file gets its final name only once fully written,
and each request writes a small JSON *receipt* as soon as it finishes. A run can therefore be
interrupted, or a task retried, at any point.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropweave.operators.manifest import list_required_scenes
from cropweave.operators.materialize import checkpoint_frame
from cropweave.session import task_count
from cropweave.sources import files
from cropweave.sources.archive import Archive, FetchError
from cropweave.sources.geojson import read_geojson

MAX_ATTEMPTS = 2

_SCENE_SCHEMA = "path string, interval_no bigint, cell_lon int, cell_lat int"
_OUTCOME_SCHEMA = "status int, error string, n_bytes bigint, sha256 string, run_no int"
_RECEIPTS = "_requests/receipts"
_RUNS = "_requests/runs"


def download_scenes(
    spark: SparkSession,
    mask_folder: str,
    intervals: Sequence[int],
    archive: Archive,
    scene_folder: str,
) -> DataFrame:
    """Download the scenes that contain a vertex of any mask polygon; see :func:`fetch_missing`."""
    features = read_geojson(spark, mask_folder).features
    return fetch_missing(
        list_required_scenes(features, intervals), archive, scene_folder
    )


def fetch_missing(
    manifest: DataFrame,
    archive: Archive,
    scene_folder: str,
    tries: int = MAX_ATTEMPTS,
    connections: int | None = None,
) -> DataFrame:
    """Download manifest scenes missing from the folder, and return one row per requested scene.

    Existing files are never requested again, and only connection failures are retried. Each row has
    this run's ``attempts``, the last ``status`` and either the ``error`` or the size and SHA-256.
    ``connections`` limits the number of concurrent requests to the archive.
    """
    spark = manifest.sparkSession
    run = _Run.begin(archive, files.qualify_path(spark, scene_folder), tries)
    schema = StructType.fromDDL(f"{_SCENE_SCHEMA}, attempts int, {_OUTCOME_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (scene, run.obtain(scene["path"])) for scene in batch.to_pylist()
            )
            rows = [
                scene | receipts[-1] | {"attempts": len(receipts)}
                for scene, receipts in results
                if receipts
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = manifest.repartition(connections or task_count(spark), "path")
    return checkpoint_frame(partitioned.mapInArrow(fetch_partition, schema))


def download_report(spark: SparkSession, scene_folder: str) -> DataFrame:
    """Return one summary row per requested path across all runs, including unfinished ones."""
    texts = files.read_texts(files.list_files(spark, f"{scene_folder}/{_RECEIPTS}"))
    receipt = from_json(
        "content", f"path string, request_no int, {_OUTCOME_SCHEMA}"
    ).alias("receipt")
    by_path = texts.select(receipt).groupBy("receipt.path")
    return by_path.agg(expr("max_by(receipt, receipt.request_no) AS last")).selectExpr(
        "path",
        "last.request_no AS requests",
        "last.status",
        "last.error",
        "if(last.n_bytes IS NULL, NULL, last.run_no) AS stored_in_run",
        "last.n_bytes",
    )


@dataclass(frozen=True)
class _Run:
    archive: Archive
    folder: str
    tries: int
    number: int

    @classmethod
    def begin(cls, archive: Archive, folder: str, tries: int) -> "_Run":
        files.create_folder(f"{folder}/{_RECEIPTS}", exist_ok=True)
        run_no = next(
            n for n in count(1) if not files.exists(f"{folder}/{_RUNS}/{n}.json")
        )
        files.write_json(f"{folder}/{_RUNS}/{run_no}.json", {"tries": tries})
        return cls(archive, folder, tries, run_no)

    def obtain(self, path: str) -> list[dict]:
        """Download the path if missing, with retries, and return this run's receipts for it."""
        receipt_files = takewhile(
            files.exists, (self._receipt_file(path, n) for n in count(1))
        )
        receipts = list(map(files.read_json, receipt_files))
        while True:
            run_receipts = [
                receipt for receipt in receipts if receipt["run_no"] == self.number
            ]
            error_statuses = [
                receipt["status"] for receipt in run_receipts if "error" in receipt
            ]
            stop_retrying = any(error_statuses) or len(error_statuses) >= self.tries
            if stop_retrying or files.exists(files.safe_join(self.folder, path)):
                return run_receipts
            receipts.append(self._request(path, len(receipts) + 1))

    def _request(self, path: str, request_no: int) -> dict:
        receipt = {"path": path, "request_no": request_no, "run_no": self.number}
        try:
            chunks = self.archive.fetch(path, request_no)
            # Read the first chunk before opening the file, so a rejected request creates no output.
            first_chunk = next(chunks, b"")
            with files.create_file(files.safe_join(self.folder, path)) as stream:
                digest, n_bytes = hashlib.sha256(first_chunk), stream.write(first_chunk)
                for chunk in chunks:
                    digest.update(chunk)
                    n_bytes += stream.write(chunk)
                receipt.update(
                    status=HTTPStatus.OK, n_bytes=n_bytes, sha256=digest.hexdigest()
                )
                # Write the receipt before the file is committed, so every stored file has one.
                files.write_json(self._receipt_file(path, request_no), receipt)
        except FetchError as error:
            receipt.update(status=error.status, error=str(error))
            files.write_json(self._receipt_file(path, request_no), receipt)
        return receipt

    def _receipt_file(self, path: str, request_no: int) -> str:
        return files.safe_join(
            f"{self.folder}/{_RECEIPTS}", f"{path}.{request_no}.json"
        )
