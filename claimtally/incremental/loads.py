"""Plan incremental loads and merge them into stored tables."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimtally.operators.joins import union_by_name
from claimtally.sources.files import Folder
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import scratch_space

_DELIVERIES = "_deliveries"
_FILE_PATH = "_metadata.file_path"
_FILE_VERSION = (
    "concat(_metadata.file_size, '@', unix_millis(_metadata.file_modification_time))"
)


@dataclass(frozen=True)
class Load:
    """A batch of rows from ``files`` with ingest times in ``[start, end)``. Stores track applied loads by ``id``."""

    id: str
    files: tuple[str, ...]
    start: datetime | None
    end: datetime | None

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Filter a file-based table to this load's rows. Other files are pruned from the scan."""
        df = table.filter(col(_FILE_PATH).isin(*self.files))
        if self.start:
            df = df.filter(f"ingest_datetime >= timestamp_ntz'{self.start}'")
        if self.end:
            df = df.filter(
                f"ingest_datetime < timestamp_ntz'{self.end}' or ingest_datetime is null"
            )
        return df


@dataclass(frozen=True)
class LoadPlan:
    """Loads that cover every input row exactly once, and the ``location`` of their target store."""

    location: str
    loads: list[Load]


def plan_loads(
    location: str, tables: Iterable[DataFrame], cutoffs: Iterable[datetime] = ()
) -> LoadPlan:
    """Return the loads previously planned for ``location``, followed by loads for any new files.

    New rows are detected by file, regardless of ingest time, and split into loads at ``cutoffs``. If a tracked file
    was modified or deleted, its rows cannot be retracted, so the plan starts a full rebuild in a new directory.
    """
    listing = union_by_name(
        *(
            table.selectExpr(f"{_FILE_PATH} as file", f"{_FILE_VERSION} as version")
            for table in tables
        )
    )
    current_files = dict(listing.distinct().collect())
    folder = Folder(listing.sparkSession, location)
    manifest_names = [
        name for name in folder.names(_DELIVERIES) if name.endswith(".json")
    ]
    manifests = [
        json.loads(folder.read_text(f"{_DELIVERIES}/{name}")) for name in manifest_names
    ]

    rebuild_id = manifests[-1]["rebuild"] if manifests else 0
    manifests = [
        manifest for manifest in manifests if manifest["rebuild"] == rebuild_id
    ]
    tracked_files = {
        file: version
        for manifest in manifests
        for file, version in manifest["files"].items()
    }
    if not tracked_files.items() <= current_files.items():
        rebuild_id, manifests, tracked_files = rebuild_id + 1, [], {}
    if current_files != tracked_files or not manifests:
        new_files = dict(sorted(current_files.items() - tracked_files.items()))
        manifests.append(
            {
                "rebuild": rebuild_id,
                "files": new_files,
                "cuts": [str(cutoff) for cutoff in sorted(set(cutoffs))],
            }
        )
        folder.create_text(
            f"{_DELIVERIES}/{len(manifest_names):010d}.json", json.dumps(manifests[-1])
        )

    loads = [
        Load(f"{manifest_index}.{interval_index}", tuple(manifest["files"]), *interval)
        for manifest_index, manifest in enumerate(manifests)
        for interval_index, interval in enumerate(
            pairwise([None, *map(datetime.fromisoformat, manifest["cuts"]), None])
        )
    ]
    return LoadPlan(
        f"{location}/rebuild-{rebuild_id}" if rebuild_id else location, loads
    )


def merge_into(
    table: StoredTable,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load_id: LoadId,
) -> None:
    """Upsert ``updates``, which must have one row per key, rewriting only the affected partitions.

    ``merge_fn`` reduces existing and new rows to one row per key. A key must always map to the same partition.
    """
    if table.holds(load_id):
        return
    if not table.exists:
        table.append(updates, load_id)
        return
    with scratch_space(table.spark) as save:
        updates = save(updates)
        affected_partitions = table.partitions_of(updates)
        table.replace(
            merge_fn(table.read(affected_partitions).unionByName(updates)),
            affected_partitions,
            load_id,
        )
