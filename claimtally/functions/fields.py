"""Coded claim fields, their code systems and the claim types they apply to.

Sets of fields are encoded as integer bitmasks to keep per-line results narrow.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from claimtally.functions.expressions import literal

INSTITUTIONAL = "institutional"
PROFESSIONAL = "professional"

# Maps a line's drg_code_type to the code system used to validate its DRG code.
DRG_SYSTEMS = {"ms-drg": "ms_drg", "apr-drg": "apr_drg"}


@dataclass(frozen=True)
class CodeField:
    """A claim column that holds a code.

    ``system`` names its code system; ``None`` means it is determined by ``drg_code_type``. A field with a
    ``claim_type`` applies to lines whose claim type matches exactly or is null.
    """

    name: str
    system: str | None
    claim_type: str | None = None

    @property
    def bit(self) -> int:
        """The bit that represents this field in a bitmask."""
        return 1 << ALL_FIELDS.index(self)

    @property
    def systems(self) -> tuple[str, ...]:
        """The code systems this field may be validated against."""
        return (self.system,) if self.system else tuple(DRG_SYSTEMS.values())

    @property
    def line_system(self) -> str:
        """The SQL expression for this field's code system on a claim line; null if there is none."""
        return literal(self.system) if self.system else drg_system()

    def is_in(self, bitmask: str) -> str:
        """Return a SQL predicate that checks whether this field's bit is set in a bitmask column."""
        return f"(({bitmask} & {self.bit}) <> 0)"


# Fields to validate, with their code systems and required claim types.
MEDICAL_FIELDS = (
    CodeField("drg_code", None, INSTITUTIONAL),
    CodeField("revenue_center_code", "revenue_center", INSTITUTIONAL),
    CodeField("hcpcs_code", "hcpcs_level_2"),
    CodeField("diagnosis_code_1", "icd_10_cm"),
    CodeField("diagnosis_code_2", "icd_10_cm"),
    CodeField("diagnosis_code_3", "icd_10_cm"),
    CodeField("procedure_code_1", "icd_10_pcs", INSTITUTIONAL),
    CodeField("procedure_code_2", "icd_10_pcs", INSTITUTIONAL),
    CodeField("procedure_code_3", "icd_10_pcs", INSTITUTIONAL),
    CodeField("discharge_disposition_code", "discharge_disposition", INSTITUTIONAL),
    CodeField("admit_source_code", "admit_source", INSTITUTIONAL),
    CodeField("admit_type_code", "admit_type", INSTITUTIONAL),
    CodeField("bill_type_code", "bill_type", INSTITUTIONAL),
    CodeField("place_of_service_code", "place_of_service", PROFESSIONAL),
    CodeField("rendering_npi", "provider"),
    CodeField("billing_npi", "provider"),
    CodeField("facility_npi", "provider"),
)
PHARMACY_FIELDS = (CodeField("ndc_code", "ndc"),)
ALL_FIELDS = MEDICAL_FIELDS + PHARMACY_FIELDS

CODE_SYSTEMS = (
    *DRG_SYSTEMS.values(),
    *dict.fromkeys(field.system for field in ALL_FIELDS if field.system),
)


def get_fields_for_systems(*systems: str) -> tuple[CodeField, ...]:
    """Return the fields validated against any of the given code systems."""
    return tuple(field for field in ALL_FIELDS if field.system in systems)


def field_bitmask(fields: Iterable[CodeField]) -> int:
    """Encode the given fields as an integer bitmask."""
    return sum(field.bit for field in fields)


def populated_fields_mask(fields: Iterable[CodeField]) -> str:
    """Return SQL for the bitmask of the given fields that are neither null nor empty on a line."""
    return (
        "("
        + " | ".join(f"if({field.name} <> '', {field.bit}, 0)" for field in fields)
        + ")"
    )


def applicable_medical_fields_mask() -> str:
    """Return SQL for the bitmask of fields that apply to a medical line's ``claim_type``."""

    def get_claim_type_mask(claim_type: str | None) -> int:
        return field_bitmask(
            field for field in MEDICAL_FIELDS if field.claim_type in (None, claim_type)
        )

    return f"""case
        when claim_type is null then {field_bitmask(MEDICAL_FIELDS)}
        when claim_type = '{INSTITUTIONAL}' then {get_claim_type_mask(INSTITUTIONAL)}
        when claim_type = '{PROFESSIONAL}' then {get_claim_type_mask(PROFESSIONAL)}
        else {get_claim_type_mask(None)} end"""


def drg_system() -> str:
    """Return SQL that maps ``drg_code_type`` to its code system, or null if there is no exact match."""
    cases = " ".join(
        f"when {literal(code_type)} then {literal(system)}"
        for code_type, system in DRG_SYSTEMS.items()
    )
    return f"case drg_code_type {cases} end"
