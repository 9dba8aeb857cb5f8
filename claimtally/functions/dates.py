"""SQL expressions for service dates and month arithmetic. Months are YYYYMM integers."""

MEDICAL_SERVICE_DATE = (
    "coalesce(cast(claim_line_start_date as date), cast(claim_start_date as date))"
)
PHARMACY_SERVICE_DATE = (
    "coalesce(cast(dispensing_date as date), cast(paid_date as date))"
)


def month_of(date: str) -> str:
    """Convert a date to a YYYYMM integer."""
    return f"(year({date}) * 100 + month({date}))"


def parse_month(text: str) -> str:
    """Parse ``YYYYMM`` or ``YYYY-MM`` as an integer, returning null for non-numeric text."""
    return f"try_cast(replace(trim(cast({text} as string)), '-', '') as int)"


def month_index(month: str = "year_month_int") -> str:
    """Convert a month to a sequential index that is contiguous across year boundaries."""
    return f"cast({month} div 100 * 12 + {month} % 100 - 1 as int)"


def month_from_index(index: str) -> str:
    """Convert a sequential index back to YYYYMM; the inverse of :func:`month_index`."""
    return f"cast(({index}) div 12 * 100 + ({index}) % 12 + 1 as int)"


def add_months(month: str, num_months: str) -> str:
    """Add ``num_months`` to a month."""
    return month_from_index(f"{month_index(month)} + {num_months}")


def month_label(month: str = "year_month_int") -> str:
    """Format a month as ``YYYY-MM``."""
    return f"concat(lpad(cast({month} div 100 as string), 4, '0'), '-', right(cast({month} as string), 2))"


def year_of(month: str = "year_month_int") -> str:
    """Extract the year from a YYYYMM integer."""
    return f"cast({month} div 100 as int)"


def quarter_label(month: str = "year_month_int") -> str:
    """Return the quarter label for a month, such as ``2024Q3``."""
    return f"concat({month} div 100, 'Q', ({month} % 100 + 2) div 3)"
