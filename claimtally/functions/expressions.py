"""Helpers for building SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(28,2)"


def alias_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``alias_exprs(lines="count(*)")``."""
    return [expr(f"{expression} as {name}") for name, expression in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return alias_exprs(**{column: f"sum({column})" for column in columns})


def literal(value: str | int | float | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def to_sql_literals(values: Iterable[str | int | float | None]) -> str:
    """Format Python values as comma-separated SQL literals for ``in (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is zero."""
    return f"try_divide(cast({numerator} as double), cast({denominator} as double))"


def to_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all totals, treating null as zero.

    Decimals keep totals deterministic regardless of the order in which tasks aggregate them.
    """
    return f"cast(coalesce({amount}, 0) as {MONEY})"


def is_populated(column: str) -> str:
    """Check that a string is neither null nor empty. Whitespace counts as populated."""
    return f"coalesce({column} <> '', false)"


def sorted_median(values: str) -> str:
    """Compute the exact median of a sorted array of decimals."""
    return f"(({values}[(size({values}) - 1) div 2] + {values}[size({values}) div 2]) * 0.5)"
