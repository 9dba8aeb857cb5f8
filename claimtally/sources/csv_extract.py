"""Read and write spreadsheet-compatible CSV extracts that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources.report_folder import FileFormat, read_report, write_report

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false"}

# Nulls are written as empty fields and empty strings as "". Spark reads any value equal to nullValue
# as null, so set it to a random sentinel to preserve empty strings.
CSV = FileFormat(
    "csv",
    write_options={
        **_DIALECT_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_DIALECT_OPTIONS,
        **_STRICT_READ_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid4().hex,
    },
)


def write_extract(rows: DataFrame, location: str) -> str:
    """Overwrite the CSV extract at ``location`` with ``rows``. Identifier columns are rejected."""
    return write_report(rows, location, CSV)


def read_extract(spark: SparkSession, location: str) -> DataFrame:
    """Read the current extract at ``location`` using the schema it was written with."""
    return read_report(spark, location, CSV)


def export_extract(rows: DataFrame, location: str) -> DataFrame:
    """Write an extract and read it back as downstream consumers will see it."""
    write_extract(rows, location)
    return read_extract(rows.sparkSession, location)
