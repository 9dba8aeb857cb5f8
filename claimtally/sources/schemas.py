"""Input table definitions and schema validation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from claimtally.functions.fields import MEDICAL_FIELDS

# Accepted Spark types for each column category. The first type is used in streaming schemas.
TEXT_TYPES = ("string",)
INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")
MONTH_TYPES = ("string", "int", "bigint")
DATE_TYPES = ("date", "timestamp_ntz", "timestamp")
DATETIME_TYPES = ("timestamp_ntz", "timestamp", "date")
LOAD_TIME_TYPES = ("timestamp_ntz",)
AMOUNT_TYPES = ("decimal(18,2)",)

ColumnTypes = Mapping[str, tuple[str, ...]]


class SchemaError(ValueError):
    """Raised when a table has missing, mistyped or disallowed columns."""


@dataclass(frozen=True)
class TableSpec:
    """An input table schema. The two main builds need the ``required`` columns; other jobs use ``optional`` ones."""

    name: str
    required: ColumnTypes
    optional: ColumnTypes = field(default_factory=dict)

    @property
    def columns(self) -> ColumnTypes:
        """All required and optional columns."""
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {types[0]}" for name, types in self.columns.items())

    def check(self, df: DataFrame) -> DataFrame:
        """Validate and return ``df``, or raise :class:`SchemaError` listing every missing or mistyped column."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} is missing" for name in self.required if name not in actual_types
        ]
        errors += [
            f"{name} is {actual_types[name]}, expected {' or '.join(expected_types)}"
            for name, expected_types in self.columns.items()
            if name in actual_types
            and _get_base_type(actual_types[name])
            not in map(_get_base_type, expected_types)
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df


def _get_base_type(data_type: str) -> str:
    return data_type.partition("(")[0]


_GROUP_COLUMNS = {"data_source": TEXT_TYPES, "payer": TEXT_TYPES, "plan": TEXT_TYPES}
_INPUT_LINE_COLUMNS = {
    "person_id": TEXT_TYPES,
    "claim_id": TEXT_TYPES,
    "claim_line_number": INTEGER_TYPES,
    "paid_amount": AMOUNT_TYPES,
    "ingest_datetime": LOAD_TIME_TYPES,
}

MEMBER_MONTHS = TableSpec(
    "member_months",
    required={**_GROUP_COLUMNS, "person_id": TEXT_TYPES, "year_month": MONTH_TYPES},
    optional={"member_id": TEXT_TYPES, "ingest_datetime": LOAD_TIME_TYPES},
)
CORE_MEDICAL = TableSpec(
    "core_medical_claim",
    required={
        **_GROUP_COLUMNS,
        "person_id": TEXT_TYPES,
        "claim_id": TEXT_TYPES,
        "claim_start_date": DATE_TYPES,
        "claim_line_start_date": DATE_TYPES,
        "paid_amount": AMOUNT_TYPES,
    },
    optional={
        "claim_line_number": INTEGER_TYPES,
        "claim_type": TEXT_TYPES,
        "paid_date": DATE_TYPES,
        "ingest_datetime": LOAD_TIME_TYPES,
    },
)
INPUT_MEDICAL = TableSpec(
    "input_medical_claim",
    required={
        **_GROUP_COLUMNS,
        "claim_type": TEXT_TYPES,
        "claim_start_date": DATETIME_TYPES,
        "claim_line_start_date": DATETIME_TYPES,
        "drg_code_type": TEXT_TYPES,
        **{code_field.name: TEXT_TYPES for code_field in MEDICAL_FIELDS},
    },
    optional={
        **_INPUT_LINE_COLUMNS,
        "replaces_claim_id": TEXT_TYPES,
        "paid_date": DATE_TYPES,
        "charge_amount": AMOUNT_TYPES,
    },
)
INPUT_PHARMACY = TableSpec(
    "input_pharmacy_claim",
    required={
        **_GROUP_COLUMNS,
        "dispensing_date": DATETIME_TYPES,
        "paid_date": DATE_TYPES,
        "ndc_code": TEXT_TYPES,
    },
    optional=_INPUT_LINE_COLUMNS,
)
CODE_SETS = TableSpec(
    "code_sets",
    required={"code_system": TEXT_TYPES, "code": TEXT_TYPES},
    optional={"description": TEXT_TYPES, "added_on": DATE_TYPES},
)
NDC_CODES = TableSpec(
    "ndc_codes", required={"ndc": TEXT_TYPES}, optional={"description": TEXT_TYPES}
)
PROVIDER_REGISTRY = TableSpec(
    "provider_registry",
    required={"npi": TEXT_TYPES},
    optional={
        "entity_type": TEXT_TYPES,
        "provider_name": TEXT_TYPES,
        "specialty": TEXT_TYPES,
    },
)
CALENDAR = TableSpec(
    "ref_calendar",
    required={"full_date": DATE_TYPES},
    optional={
        "day": INTEGER_TYPES,
        "year_month_int": INTEGER_TYPES,
        "year_month": TEXT_TYPES,
    },
)

INPUT_TABLES = (
    MEMBER_MONTHS,
    CORE_MEDICAL,
    INPUT_MEDICAL,
    INPUT_PHARMACY,
    CODE_SETS,
    NDC_CODES,
    PROVIDER_REGISTRY,
    CALENDAR,
)

IDENTIFIER_COLUMNS = frozenset(
    {"person_id", "member_id", "claim_id", "claim_line_number"}
)


def reject_identifier_columns(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` if it has person or claim identifier columns.

    Names are matched by suffix, so derived columns such as ``root_claim_id`` are also rejected.
    """
    identifier_columns = [
        column
        for column in df.columns
        if column.lower().endswith(tuple(IDENTIFIER_COLUMNS))
    ]
    if identifier_columns:
        raise SchemaError(
            f"identifier columns must not be published: {', '.join(identifier_columns)}"
        )
    return df
