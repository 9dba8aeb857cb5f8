"""Schemas, column descriptions and a reader for the two output tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.expressions import MONEY
from claimtally.sources.csv_extract import CSV
from claimtally.sources.files import Folder
from claimtally.sources.report_folder import PARQUET, read_report
from claimtally.sources.schemas import SchemaError


@dataclass(frozen=True)
class OutputTable:
    """A published table. ``columns`` maps each column name to its type and description, in schema order."""

    name: str
    description: str
    columns: Mapping[str, tuple[str, str]]

    @property
    def column_descriptions(self) -> dict[str, str]:
        """Descriptions keyed by column name."""
        return {name: description for name, (_, description) in self.columns.items()}

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table as Parquet or CSV from its subdirectory of ``base_dir``, dropping any extra columns."""
        location = f"{base_dir}/{self.name}"
        file_format = (
            CSV
            if any(name.endswith(".csv") for name in Folder(spark, location).names(""))
            else PARQUET
        )
        actual_columns = spark.read.load(
            location, file_format.name, **file_format.read_options
        ).columns
        if missing_columns := [
            name for name in self.columns if name not in actual_columns
        ]:
            raise SchemaError(
                f"{location} lacks the columns {', '.join(missing_columns)}"
            )
        cast_exprs = (
            f"cast({name} as {data_type}) as {name}"
            for name, (data_type, _) in self.columns.items()
        )
        return read_report(spark, location, file_format).selectExpr(*cast_exprs)


_GROUP_MONTH_COLUMNS = {
    "data_source": ("string", "The feed that delivered the rows."),
    "payer": (
        "string",
        "The insurer, spelled as the feed spells it; null and empty text are reported apart.",
    ),
    "plan": (
        "string",
        "The insurer's product, spelled as the feed spells it; null and empty text are reported apart.",
    ),
    "year_month_int": ("int", "The month of coverage or service as the number YYYYMM."),
    "year_month": ("string", "The same month as the text YYYY-MM."),
}
_LAST_RUN_COLUMN = {
    "last_run": (
        "string",
        "The stamp of the run that built the table; by default its start in UTC.",
    )
}

SUMMARY_TABLE = OutputTable(
    "monthly_summary",
    "Enrollment against the medical claims of enrolled people, for every month from a group's first to its last.",
    {
        **_GROUP_MONTH_COLUMNS,
        "member_months": ("bigint", "Enrollment rows, repeats included."),
        "members": (
            "bigint",
            "Distinct enrolled people; not additive over months or groups.",
        ),
        "claims": (
            "bigint",
            "Distinct claims with an enrolled line in the month; not additive over months.",
        ),
        "claim_lines": (
            "bigint",
            "Claim lines whose person is enrolled in the same group and month.",
        ),
        "paid_amount": (
            MONEY,
            "What was paid on the enrolled lines, net of reversals.",
        ),
        "members_with_claims": (
            "bigint",
            "Distinct enrolled people with a claim line.",
        ),
        "pct_members_with_claims": (
            "double",
            "Members with claims per member month, as a fraction.",
        ),
        "claims_per_1000": (
            "double",
            "Claims per thousand member months, not annualized.",
        ),
        "pmpm_paid": (
            "double",
            "Paid amount per member month; null without enrollment.",
        ),
        "avg_paid_per_claim": ("double", "Paid amount per claim; null without claims."),
        **_LAST_RUN_COLUMN,
    },
)
VALIDITY_TABLE = OutputTable(
    "mapping_validity_monthly",
    "How many delivered claim lines carry a listed code, per group, service month and code field.",
    {
        **_GROUP_MONTH_COLUMNS,
        "field_name": (
            "string",
            "The checked column: one of 17 on medical lines, or the drug code on pharmacy lines.",
        ),
        "claim_lines_total": (
            "bigint",
            "All lines with the field; one whose code is listed n times counts n times.",
        ),
        "applicable_claim_lines": (
            "bigint",
            "Lines whose claim type calls for the field.",
        ),
        "valid_claim_lines": (
            "bigint",
            "Applicable lines whose code is listed exactly as written.",
        ),
        "invalid_claim_lines": (
            "bigint",
            "Applicable lines with a code that its list lacks.",
        ),
        "null_claim_lines": ("bigint", "Applicable lines whose code is null or empty."),
        "not_applicable_claim_lines": (
            "bigint",
            "Lines of a claim type that does not use the field.",
        ),
        "valid_rate": ("double", "Valid lines as a share of all lines."),
        "invalid_rate": ("double", "Invalid lines as a share of all lines."),
        "null_rate": (
            "double",
            "Applicable lines without a code as a share of all lines.",
        ),
        "not_applicable_rate": (
            "double",
            "Lines that do not use the field as a share of all lines.",
        ),
        "valid_rate_applicable": (
            "double",
            "Valid lines as a share of the applicable ones; null if there are none.",
        ),
        **_LAST_RUN_COLUMN,
    },
)
