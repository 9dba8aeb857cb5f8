"""SQL expressions for normalizing codes and validating their format."""

from string import ascii_lowercase, ascii_uppercase, digits

from claimtally.functions.expressions import literal

# Fixed widths of the numeric code systems, whose leading zeros are often dropped.
NUMERIC_WIDTHS = {
    "ms_drg": 3,
    "apr_drg": 3,
    "revenue_center": 4,
    "discharge_disposition": 2,
    "place_of_service": 2,
    "ndc": 11,
}

NPI_LENGTH = 10
# Card issuer prefix included in the NPI check digit calculation.
NPI_PREFIX = "80840"


def is_digits(code: str) -> str:
    """Check that the code is non-empty and contains only the digits 0-9."""
    return f"({code} <> '' and btrim({code}, '{digits}') = '')"


def normalize_code(code: str) -> str:
    """Uppercase the code and remove spaces, dots and hyphens. Non-ASCII letters are unchanged."""
    return f"translate({code}, '{ascii_lowercase} .-', '{ascii_uppercase}')"


def zero_pad_code(code: str, system: str) -> str:
    """Left-pad a numeric code with zeros to its code system's width. Other codes are unchanged."""
    cases = " ".join(
        f"when {literal(name)} then {width}" for name, width in NUMERIC_WIDTHS.items()
    )
    width = f"greatest(case {system} {cases} else 0 end, length({code}))"
    return f"if({is_digits(code)}, lpad({code}, {width}, '0'), {code})"


def has_npi_format(code: str) -> str:
    """Check that the code consists of exactly ten digits."""
    return f"(length({code}) = {NPI_LENGTH} and {is_digits(code)})"


def has_valid_npi_check_digit(code: str) -> str:
    """Check that a ten-digit NPI ends with a valid Luhn check digit."""
    return f"luhn_check(concat('{NPI_PREFIX}', {code}))"
