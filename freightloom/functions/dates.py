"""Date parsing and calendar attributes, independent of time zone and locale."""

from datetime import date

# English month and weekday names, in calendar order.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
NAME_WIDTH = 9


def parse_date_prefix(text: str) -> str:
    """Parse a leading YYYY-MM-DD date from the trimmed text, returning null if it is invalid.

    A plain cast would also accept ``2024``, ``2024-1-5`` and ``+2024-01-05``. Checking for both
    hyphens and a digit at each end rules these out at a fraction of the cost of a regex.
    """

    def substr(start: int, length: int = 1) -> str:
        return f"string(substr(binary(ltrim({text})), {start}, {length}))"

    has_iso_format = (
        f"{substr(5)} = '-' AND {substr(8)} = '-'"
        f" AND {substr(10)} >= '0' AND {substr(10)} <= '9' AND ltrim({text}) >= '0001'"
    )
    return f"CASE WHEN {has_iso_format} THEN try_cast({substr(1, 10)} AS DATE) END"


def date_literal(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def format_year_month(date_col: str) -> str:
    """Format a date as YYYY-MM."""
    return f"left(CAST({date_col} AS STRING), 7)"


def date_range(first: str, last: str) -> str:
    """Build an array of dates from ``first`` to ``last``, inclusive."""
    epoch_days = f"sequence(unix_date({first}), unix_date({last}))"
    return f"transform({epoch_days}, number -> date_from_unix_date(number))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    date_parts = f"year({timestamp}), month({timestamp}), day({timestamp})"
    return f"make_timestamp_ntz({date_parts}, hour({timestamp}), 0, 0)"


def calendar_attributes(date_col: str) -> dict[str, str]:
    """Return the calendar dimension attributes for a date. Uses ISO weeks; Sunday is day 0."""
    return {
        "calendar_year": f"year({date_col})",
        "calendar_quarter": f"quarter({date_col})",
        "month_numerical": f"month({date_col})",
        "month_name_expanded": _padded_name(f"month({date_col})", MONTH_NAMES),
        "week_of_year": f"weekofyear({date_col})",
        "day_of_week_numerical": f"dayofweek({date_col}) - 1",
        "day_name": _padded_name(f"dayofweek({date_col})", DAY_NAMES),
        "is_weekend_flag": f"dayofweek({date_col}) IN (1, 7)",
        "financial_period_code": format_year_month(date_col),
    }


def _padded_name(position: str, names: list[str]) -> str:
    choices = ", ".join(f"'{name.ljust(NAME_WIDTH)}'" for name in names)
    return f"elt({position}, {choices})"
