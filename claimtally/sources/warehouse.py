"""Access to the input tables."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources import schemas
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.schemas import TableSpec


class Warehouse:
    """Reader for the input tables, each a Parquet file or directory ``NAME.parquet`` under ``data_dir``.

    ``tables`` overrides individual tables, for example ``{"member_months": spark.table(...)}``.
    Tables are loaded lazily, and their schemas are validated on access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._tables = dict(tables or {})

    def table(self, spec: TableSpec) -> DataFrame:
        """Load a table and validate its schema against ``spec``."""
        if spec.name not in self._tables:
            if self._data_dir is None:
                raise LookupError(
                    f"table {spec.name} was not supplied and there is no folder to read it from"
                )
            self._tables[spec.name] = self.spark.read.parquet(
                f"{self._data_dir}/{spec.name}.parquet"
            )
        return spec.check(self._tables[spec.name])

    @property
    def member_months(self) -> DataFrame:
        """Enrollment: one row per person, group and covered month."""
        return self.table(schemas.MEMBER_MONTHS)

    @property
    def core_medical(self) -> DataFrame:
        """Medical claim lines from the warehouse's core layer."""
        return self.table(schemas.CORE_MEDICAL)

    @property
    def input_medical(self) -> DataFrame:
        """Raw medical claim lines."""
        return self.table(schemas.INPUT_MEDICAL)

    @property
    def input_pharmacy(self) -> DataFrame:
        """Raw pharmacy claim lines."""
        return self.table(schemas.INPUT_PHARMACY)

    @property
    def code_sets(self) -> DataFrame:
        """Reference table of medical codes."""
        return self.table(schemas.CODE_SETS)

    @property
    def ndc_codes(self) -> DataFrame:
        """Reference table of National Drug Codes (NDC)."""
        return self.table(schemas.NDC_CODES)

    @property
    def providers(self) -> DataFrame:
        """One row per registered provider."""
        return self.table(schemas.PROVIDER_REGISTRY)

    @cached_property
    def calendar(self) -> Calendar:
        """Calendar of valid reporting dates."""
        return Calendar.from_table(self.table(schemas.CALENDAR))

    @cached_property
    def code_lists(self) -> CodeLists:
        """Reference code lists for all medical and pharmacy fields."""
        return CodeLists.of(
            self.code_sets,
            provider=self.providers.select("npi"),
            ndc=self.ndc_codes.select("ndc"),
        )

    @cached_property
    def medical_code_lists(self) -> CodeLists:
        """Reference code lists for the medical fields only."""
        return CodeLists.of(self.code_sets, provider=self.providers.select("npi"))
