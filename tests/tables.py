"""Builders for test input tables. Rows specify only the columns relevant to a test; all values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.schemas import CODE_SETS, TableSpec

CALENDAR = Calendar(date(2022, 1, 1), date(2025, 12, 31))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}
_DEFAULTS = {
    "data_source": "feed",
    "payer": "payer",
    "plan": "plan",
    "person_id": "p1",
    "year_month": "2024-01",
    "claim_id": "c1",
    "claim_line_number": 1,
    "claim_line_start_date": "2024-01-10",
    "dispensing_date": "2024-01-10",
    "ingest_datetime": "2024-02-01",
}


def build_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Dates and amounts may be given as strings."""
    columns = {}
    for name, (data_type, *_) in spec.columns.items():
        values = [row.get(name, _DEFAULTS.get(name)) for row in rows]
        if data_type in _PARSERS:
            values = [
                _PARSERS[data_type](value) if isinstance(value, str | int) else value
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def table(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from the rows using the spec's schema."""
    return spark.createDataFrame(build_arrow_table(spec, rows), spec.ddl)


def code_sets(spark: SparkSession, **codes_by_system: list[str]) -> DataFrame:
    """Build a code sets DataFrame from lists of codes keyed by code system."""
    rows = [
        {"code_system": system, "code": code}
        for system, codes in codes_by_system.items()
        for code in codes
    ]
    return table(spark, CODE_SETS, rows)


def code_lists(spark: SparkSession, **codes_by_system: list[str]) -> CodeLists:
    """Wrap the result of :func:`code_sets` in :class:`CodeLists` for code validation."""
    return CodeLists.of(code_sets(spark, **codes_by_system))
