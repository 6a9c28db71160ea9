import hashlib
import itertools
import re
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from freightloom.functions import csv_fields
from freightloom.functions.dates import (
    calendar_attributes,
    truncate_to_hour,
    parse_date_prefix,
)
from freightloom.functions.numbers import safe_divide, safe_divide_or_zero
from freightloom.functions.text import trim_lower, surrogate_key, title_case
from freightloom.operators.frames import create_literal_df
from freightloom.schemas import BOOLEAN, DECIMAL, INT


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a SQL expression with each input string as column ``x``."""

    def evaluate(expression, texts):
        df = create_literal_df(spark, ({"x": text} for text in texts), "x string")
        return dict(df.selectExpr("x", expression).collect())

    return evaluate


def parse_iso_date(text):
    prefix = text.lstrip(" ")[:10]
    try:
        return (
            date.fromisoformat(prefix)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", prefix, re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_date_parsing_matches_python_reference(apply):
    # Synthetic corruptions: replace every pair of characters in a valid date.
    texts = {
        "",
        "2024",
        " 2024-02-29 00:00:00",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
    }
    for i, j in itertools.combinations(range(11), 2):
        for char_i, char_j in itertools.product(("", *"019-+ T\t\x7fé٣"), repeat=2):
            chars = list("2024-01-12x")
            chars[i], chars[j] = char_i, char_j
            texts.add("".join(chars))
    assert apply(parse_date_prefix("x"), texts) == {
        text: parse_iso_date(text) for text in texts
    }


def test_surrogate_key_is_md5_of_unnormalized_id(apply):
    ids = ["P1", "p1", "P1 ", "", "標準"]
    expected = {
        text: str(uuid.UUID(hashlib.md5(text.encode()).hexdigest())) for text in ids
    }
    assert expected["P1"] == "5f2b9323-c39e-e3c8-61a7-b382d205c3d3"
    assert apply(surrogate_key("x"), [*ids, None]) == expected | {None: None}


def test_title_case_capitalizes_after_any_separator(apply):
    expected = {
        "o'dell-BAY": "O'Dell-Bay",
        "3RD ave": "3rd Ave",
        "éast_DOCK/ö": "Éast_Dock/Ö",
        "a\tb\n": "A\tB\n",
        "": "",
        None: None,
    }
    assert apply(title_case("x"), expected) == expected


def test_trim_lower_strips_spaces_but_not_tabs(apply):
    expected = {"  Sea ": "sea", "SEA\t": "sea\t", " É": " é", "  ": "", None: None}
    assert apply(trim_lower("x"), expected) == expected


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    def get_attributes(day):
        return tuple(
            spark.range(1)
            .selectExpr(*calendar_attributes(f"DATE '{day}'").values())
            .first()
        )

    assert get_attributes("2023-01-01") == (
        2023,
        1,
        1,
        "January  ",
        52,
        0,
        "Sunday   ",
        True,
        "2023-01",
    )
    assert get_attributes("2024-12-30") == (
        2024,
        4,
        12,
        "December ",
        1,
        1,
        "Monday   ",
        False,
        "2024-12",
    )


def test_truncate_to_hour_is_unaffected_by_dst_gap(spark):
    timestamp = "TIMESTAMP_NTZ '2026-03-08 02:30:59.5'"
    assert spark.sql(f"SELECT {truncate_to_hour(timestamp)}").first()[0] == datetime(
        2026, 3, 8, 2
    )


def test_safe_divide_handles_zero_divisor_and_nulls(spark):
    cases = (
        safe_divide("1", "0"),
        safe_divide("NULL", "2"),
        safe_divide_or_zero("1", "0"),
        safe_divide_or_zero("1", "4"),
    )
    assert tuple(spark.range(1).selectExpr(*cases).first()) == (None, None, 0, 0.25)


def test_csv_parsing_distinguishes_empty_from_null_and_rejects_malformed_quotes(apply):
    long_field = '"",' * 20_000
    # The malformed lines are synthetic test data.
    expected = {
        'a,,"", b ,': ["a", None, "", " b ", None],
        '"x, ""y""",\\': ['x, "y"', "\\"],
        f'"{long_field}"': ['",' * 20_000],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        'a,"b': None,
        '"': None,
    }
    raw_fields = csv_fields.extract_raw_fields("x")
    is_well_quoted = csv_fields.is_well_quoted("x", raw_fields)
    parse_expr = (
        f"CASE WHEN {is_well_quoted} THEN {csv_fields.unquote_fields(raw_fields)} END"
    )
    assert apply(parse_expr, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            INT,
            {"+7": 7, "-2147483648": -(2**31), "007": 7},
            ["2147483648", "1.0", " 1", "1\n", "", "1e3"],
        ),
        (
            DECIMAL,
            {
                "-1.23455": Decimal("-1.2346"),
                ".5": Decimal("0.5"),
                "9" * 14: Decimal("9" * 14),
            },
            ["1" + "0" * 14, "1e3", "NaN", ".", "1 "],
        ),
        (BOOLEAN, {"TRUE": True, "false": False}, ["t", "1", "yes", ""]),
    ],
)
def test_typed_csv_values_are_parsed_strictly(apply, data_type, fit, unfit):
    assert apply(
        csv_fields.parse_typed_value("x", data_type), [*fit, *unfit]
    ) == fit | dict.fromkeys(unfit)
