"""Publish results as catalog tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.expressions import literal
from claimtally.sources.files import Folder
from claimtally.sources.report_folder import write_report
from claimtally.sources.schemas import reject_identifier_columns
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.workspace import resolve_job_dir

BASE_SCHEMA = "data_quality"


class OutputSchema:
    """The ``data_quality`` (or ``PREFIX_data_quality``) catalog schema, with its files under ``output_dir``.

    If ``output_dir`` is not set, files are written to a new directory under the cluster's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str | None = None,
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.name = _validate_identifier(
            f"{prefix}_{BASE_SCHEMA}" if prefix else BASE_SCHEMA
        )
        self.location = Folder(
            spark, resolve_job_dir(spark, output_dir, self.name)
        ).location

    def publish(
        self,
        table_name: str,
        df: DataFrame,
        description: str = "",
        column_comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. Person and claim identifier columns are rejected.

        The catalog location is updated only after the write completes, so readers never see a partial write.
        ``description`` and ``column_comments`` are stored in the catalog. For consumers without catalog access,
        the current data is also kept in the ``table_name`` directory under ``location``.
        """
        full_name = f"{self.name}.{_validate_identifier(table_name)}"
        table = StoredTable(self.spark, f"{self.location}/editions/{table_name}")
        table.overwrite(reject_identifier_columns(df))
        (version_path,) = table.paths()
        self.spark.sql(
            f"create schema if not exists {self.name} location {literal(self.location)}"
        )
        column_metadata = [
            (name, data_type, (column_comments or {}).get(name, ""))
            for name, data_type in df.dtypes
        ]
        self._point(full_name, version_path, description, column_metadata)
        write_report(df, f"{self.location}/{table_name}", staged=version_path)
        return table.read()

    def _point(
        self,
        full_name: str,
        path: str,
        description: str,
        columns: list[tuple[str, str, str]],
    ) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(full_name):
            existing = catalog.getTable(full_name)
            if existing.tableType != "EXTERNAL":
                raise RuntimeError(
                    f"{full_name} exists and was not published by this library"
                )
            if (
                existing.description or "",
                get_column_metadata(self.spark.table(full_name)),
            ) == (description, columns):
                self.spark.sql(f"alter table {full_name} set location {literal(path)}")
                catalog.refreshTable(full_name)
                return
            # Dropping an external table removes only its metadata, not its data files.
            self.spark.sql(f"drop table {full_name}")
        ddl = ", ".join(
            f"`{name}` {data_type} comment {literal(comment)}"
            for name, data_type, comment in columns
        )
        self.spark.sql(f"""create table if not exists {full_name} ({ddl}) using parquet
            comment {literal(description)} location {literal(path)}""")


def get_column_metadata(df: DataFrame) -> list[tuple[str, str, str]]:
    """Return the name, data type and comment of each column in a catalog table."""
    return [
        (field.name, field.dataType.simpleString(), field.metadata.get("comment", ""))
        for field in df.schema
    ]


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name
