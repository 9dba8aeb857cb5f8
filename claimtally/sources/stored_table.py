"""A file-based result table with atomic, idempotent updates."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from claimtally.session import session_setting
from claimtally.sources.files import Folder

# A load is identified by a name or by a monotonically increasing streaming batch ID.
LoadId = str | int

# Once a partition has this many appended directories, the next update compacts them into one.
MAX_FOLDERS = 32
# Without rebalancing, a task writes to this many partitions concurrently before falling back to a sort-based write.
MAX_OPEN_FILES = 32

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table at ``location``, optionally partitioned by the SQL expression ``partition_by``.

    Each update writes a new data directory, then commits a small manifest listing the table's active paths and
    applied load IDs. A job that fails before the commit leaves the table unchanged, and a replayed load is
    skipped. Files are never overwritten or deleted, so an update can safely read the rows it replaces.
    Concurrent writers are not supported.

    By default, rows are shuffled by partition to produce well-sized files. With ``rebalance=False``, each task writes
    its rows without a shuffle or sort, which suits wide rows that are already evenly distributed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self._rebalance = rebalance
        self._folder = Folder(spark, location)
        self._partition = (
            partition_by and f"coalesce(cast({partition_by} as string), 'none')"
        )
        self._version = self._latest_version()

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version, even an empty one."""
        return self._version.number > 0

    def holds(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been applied."""
        return (
            load_id <= self._version.last_batch
            if isinstance(load_id, int)
            else load_id in self._version.loads
        )

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data directories and files for the given partitions (all by default)."""
        return [
            f"{self._folder.location}/{path}"
            for partition, paths in self._version.folders.items()
            if partitions is None or partition in partitions
            for path in paths
        ]

    def unused_paths(self) -> list[str]:
        """Return directories from superseded or uncommitted writes, which can be deleted once no job uses them."""
        active = {
            path.partition("/")[0]
            for paths in self._version.folders.values()
            for path in paths
        }
        names = self._folder.names("")
        return [
            f"{self._folder.location}/{name}"
            for name in names
            if name.startswith("rows-") and name not in active
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default)."""
        return self._load(self.paths(partitions))

    def with_files(self) -> DataFrame:
        """Read the table with a ``file`` column holding the relative path of each row's data file."""
        return self.read().selectExpr(
            "*", "regexp_extract(_metadata.file_path, '.*/(rows-.*)') as file"
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read data files by the relative paths that :meth:`with_files` returns."""
        return self._load([f"{self._folder.location}/{file}" for file in files])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if not self._partition:
            return [_DEFAULT_PARTITION]
        return [
            partition
            for (partition,) in rows.selectExpr(self._partition).distinct().collect()
        ]

    def within(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        partition_col = (
            expr(self._partition) if self._partition else lit(_DEFAULT_PARTITION)
        )
        return rows.filter(partition_col.isin(list(partitions)))

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, (), load_id)

    def overwrite(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(rows, list(self._version.folders), load_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        load_id: LoadId | None = None,
        files: Collection[str] = (),
    ) -> None:
        """Atomically replace the given partitions and files with ``rows``, unless the load was already applied."""
        if self.holds(load_id):
            return
        version_number = self._version.number + 1
        current = self._version.folders.items()
        retained = {
            name: self._without(paths, set(files))
            for name, paths in current
            if name not in partitions
        }
        to_compact = [
            name
            for name, paths in retained.items()
            if len({path.split("/")[0] for path in paths}) >= MAX_FOLDERS
        ]
        if to_compact:
            rows = rows.unionByName(self.read(to_compact))
        paths_by_partition = {
            name: list(paths)
            for name, paths in retained.items()
            if name not in to_compact
        }
        for partition, partition_dir in self._write(
            rows, f"rows-{version_number:06d}-{uuid4().hex[:12]}"
        ).items():
            paths_by_partition.setdefault(partition, []).append(partition_dir)
        load_ids = self._version.loads + ([load_id] if isinstance(load_id, str) else [])
        last_batch_id = (
            load_id if isinstance(load_id, int) else self._version.last_batch
        )
        version = _Version(
            version_number,
            rows.schema.jsonValue(),
            load_ids,
            last_batch_id,
            paths_by_partition,
        )
        self._folder.create_text(
            f"{_VERSIONS_DIR}/{version_number:010d}.json", json.dumps(asdict(version))
        )
        self._version = version

    def _load(self, paths: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been written to {self._folder.location}"
            )
        return self.spark.read.schema(
            StructType.fromJson(self._version.schema)
        ).parquet(*paths)

    def _without(self, paths: list[str], excluded_files: set[str]) -> list[str]:
        """Return ``paths`` without ``excluded_files``, expanding each affected directory into its remaining files."""
        affected_dirs = {
            file.rpartition("/")[0] for file in excluded_files
        }.intersection(paths)
        entries = (
            (path, name)
            for path in sorted(affected_dirs)
            for name in self._folder.names(path)
        )
        part_files = [
            f"{path}/{name}" for path, name in entries if name.startswith("part-")
        ]
        return [
            path
            for path in [*paths, *part_files]
            if path not in affected_dirs and path not in excluded_files
        ]

    def _write(self, rows: DataFrame, subdir: str) -> dict[str, str]:
        """Write ``rows`` to a new directory and return the relative path of each partition."""
        path = f"{self._folder.location}/{subdir}"
        if not self._partition:
            rows.write.parquet(path)
            return {_DEFAULT_PARTITION: subdir}
        output_df = rows.selectExpr("*", f"{self._partition} as {_PARTITION_COLUMN}")
        if self._rebalance:
            # Rebalancing produces well-sized files and splits skewed partitions across tasks.
            output_df.hint("rebalance", _PARTITION_COLUMN).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
        else:
            # Configure the DataFrame's session, since streaming micro-batches run in a separate one.
            with session_setting(
                rows.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(MAX_OPEN_FILES),
            ):
                output_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        names = self._folder.names(subdir)
        return {
            name.removeprefix(prefix): f"{subdir}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _latest_version(self) -> _Version:
        manifest_names = [
            name for name in self._folder.names(_VERSIONS_DIR) if name.endswith(".json")
        ]
        if not manifest_names:
            return _Version()
        return _Version(
            **json.loads(
                self._folder.read_text(f"{_VERSIONS_DIR}/{manifest_names[-1]}")
            )
        )
