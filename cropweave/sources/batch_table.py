"""A Parquet table with exactly-once writes, keyed by batch ID."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cropweave.sources import files
from cropweave.sources.tables import write_parquet

MAX_UNMERGED_BATCHES = 16
# Maximum number of hash partitions, which bounds the size of a commit file.
MAX_PARTITIONS = 2**16


class BatchTable:
    """A table that stores each batch in its own folder and publishes it with a small commit file.

    A batch is written to a new folder and is visible only once a commit references it, so an
    interrupted write leaves the table unchanged. Batch IDs must increase, and a single writer is
    assumed. With ``partition_by``, rows are hash-partitioned on that column, and each partition can
    be read or overwritten independently.

    With ``merge``, a function that reduces the rows of any consecutive batches to their net effect,
    the table supports merge-on-read upserts: an update writes only its own rows, and reads apply
    ``merge``. When a partition has too many batches at one level, they are compacted into one at
    the next level, so a row is rewritten a logarithmic number of times. Files are never deleted;
    storage retention policies can clean up folders that the latest commit does not reference.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._merge = merge
        self._partition = (
            partition_by and f"pmod(xxhash64({partition_by}), {MAX_PARTITIONS})"
        )

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, or None if nothing has been committed."""
        commit = self._latest_commit()
        return commit["batch"] if commit else None

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has already been committed."""
        last_batch = self.last_batch
        return last_batch is not None and batch <= last_batch

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows hash to."""
        partition_ids = rows.selectExpr(self._partition).distinct().collect()
        return [f"part={partition_id}" for (partition_id,) in partition_ids]

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        rows_per_group: int | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append a batch, using the next batch ID by default. Skip it if already committed.

        The partitions listed in ``replacing`` are overwritten in the same commit.
        """
        commit = self._latest_commit() or {"version": 0, "batch": -1, "partitions": {}}
        batch = commit["batch"] + 1 if batch is None else batch
        if batch <= commit["batch"]:
            return
        retained = {
            name: folders
            for name, folders in commit["partitions"].items()
            if name not in replacing
        }
        commit |= {
            "batch": batch,
            "partitions": retained,
            "schema": rows.schema.jsonValue(),
        }
        level = 0
        while rows is not None:
            self._commit(commit, rows, level, rows_per_group)
            rows = self._take_surplus(commit, level)
            level = level + 1

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with the given rows."""
        commit = self._latest_commit()
        self.append(rows, replacing=commit["partitions"] if commit else ())

    def read(self) -> DataFrame:
        """Read the table as of the latest commit, applying ``merge`` if configured."""
        rows = self.read_unmerged()
        return self._merge(rows) if self._merge else rows

    def read_unmerged(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of all or selected partitions, including superseded rows."""
        commit = self._latest_commit()
        if commit is None:
            raise FileNotFoundError(f"No batch has been committed to {self._folder}.")
        manifest = commit["partitions"]
        names = manifest.keys() if partitions is None else manifest.keys() & partitions
        return self._scan(
            commit, [folder for name in names for folder in manifest[name]]
        )

    def _commit(
        self, commit: dict, rows: DataFrame, level: int, rows_per_group: int | None
    ) -> None:
        """Write rows at the given compaction level and record their folders in a new commit."""
        name = f"batch-{commit['batch']}-{uuid.uuid4().hex}"
        folder = f"{self._folder}/{name}"
        written_partitions = [""]
        if self._partition:
            partitioned = rows.selectExpr("*", f"{self._partition} AS part").hint(
                "rebalance", "part"
            )
            write_parquet(partitioned, folder, "part", rows_per_group)
            written_partitions = files.get_subfolders(files.entries(folder))
        else:
            write_parquet(rows, folder, rows_per_group=rows_per_group)
        for partition in written_partitions:
            commit["partitions"].setdefault(partition, {})[
                f"{name}/{partition}"
            ] = level
        commit["version"] += 1
        files.write_json(self._commit_file(commit["version"]), commit)

    def _take_surplus(self, commit: dict, level: int) -> DataFrame | None:
        """Remove the level's folders that need compaction from ``commit`` and merge their rows."""
        to_compact = []
        for folders in commit["partitions"].values() if self._merge else ():
            candidates = [
                folder
                for folder, folder_level in folders.items()
                if folder_level == level
            ]
            for folder in candidates if len(candidates) > MAX_UNMERGED_BATCHES else ():
                del folders[folder]
                to_compact.append(folder)
        return self._merge(self._scan(commit, to_compact)) if to_compact else None

    def _scan(self, commit: dict, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(f"{self._folder}/{folder}" for folder in folders))

    def _commit_file(self, version: int) -> str:
        return f"{self._folder}/_commits/{version:012d}.json"

    def _latest_commit(self) -> dict | None:
        """Return the latest commit, or None if there are no commits.

        Versions are contiguous from 1, so an exponential search avoids listing the commit files.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            files.read_json(self._commit_file(latest_version))
            if latest_version
            else None
        )
