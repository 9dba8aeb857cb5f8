"""Read and write reports at a stable path that exposes only the current data to consumers.

Part files are named ``part-00000`` and so on, and each write overwrites them in place. No files are deleted: leftover
part files are replaced with zero-row files, and unrelated files are untouched. Part files are copied sequentially,
which is suitable for aggregates but not for claim-line tables.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtally.sources.files import Folder
from claimtally.sources.schemas import reject_identifier_columns
from claimtally.sources.workspace import scratch_folder

# Stores the report schema and acts as a commit marker: it is empty while part files are being overwritten.
_SCHEMA_FILENAME = "_schema.json"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def write_report(
    df: DataFrame,
    location: str,
    file_format: FileFormat = PARQUET,
    staged: str | None = None,
) -> str:
    """Overwrite the report at ``location`` with ``df`` and return its path. Person and claim identifiers are rejected.

    The previous version stays until ``df`` is materialized. If set, ``staged`` is a directory already holding the data.
    """
    spark = reject_identifier_columns(df).sparkSession
    target = Folder(spark, location)
    with scratch_folder(spark) as temp_dir:

        def stage_part_files(source_df: DataFrame, subdir: str) -> list[str]:
            source_df.write.save(
                f"{temp_dir}/{subdir}", file_format.name, **file_format.write_options
            )
            return _list_part_files(Folder(spark, f"{temp_dir}/{subdir}"), file_format)

        part_files = (
            _list_part_files(Folder(spark, staged), file_format)
            if staged
            else stage_part_files(df, "rows")
        )
        extra_file_count = len(_list_part_files(target, file_format)) - len(part_files)
        if extra_file_count > 0:
            part_files += (
                stage_part_files(df.limit(0), "nothing")[:1] * extra_file_count
            )
        target.write_text(_SCHEMA_FILENAME, "")
        for index, part_file in enumerate(part_files):
            target.copy_in(part_file, f"part-{index:05d}.{file_format.name}")
        target.write_text(_SCHEMA_FILENAME, df.schema.json())
    return target.location


def read_report(
    spark: SparkSession, location: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """The rows of a report, typed as they were written if this library wrote them. A half-written one is refused."""
    folder, schema = Folder(spark, location), None
    if _SCHEMA_FILENAME in folder.names(""):
        schema_json = folder.read_text(_SCHEMA_FILENAME)
        if not schema_json:
            raise RuntimeError(
                f"{location} is half-written; run the job that writes it again"
            )
        schema = StructType.fromJson(json.loads(schema_json))
    return spark.read.load(
        location, file_format.name, schema, **file_format.read_options
    )


def _list_part_files(folder: Folder, file_format: FileFormat) -> list[str]:
    names = (
        name
        for name in folder.names("")
        if name.startswith("part-") and name.endswith(file_format.name)
    )
    return [f"{folder.location}/{name}" for name in names]
