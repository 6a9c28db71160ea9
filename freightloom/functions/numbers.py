"""Expressions for monetary amounts, ratios and binning."""

from collections.abc import Mapping


def cast_money(amount: str) -> str:
    """Cast an amount to a decimal wide enough for any total."""
    return f"CAST({amount} AS DECIMAL(38, 4))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null when either operand is null or ``denominator`` is 0.

    Operands are cast to double because dividing two wide decimals keeps only six decimal places.
    """
    return f"(double({numerator}) / nullif(double({denominator}), 0))"


def safe_divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({safe_divide(numerator, denominator)}, 0)"


def share_of_rows(condition: str) -> str:
    """Build an aggregate for the fraction of rows in a group that satisfy the condition."""
    return f"(count_if({condition}) / count(*))"


def case_when(cases: Mapping[str, str], otherwise: str) -> str:
    """Select the first label whose condition is true, treating null conditions as false."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE '{otherwise}' END"
