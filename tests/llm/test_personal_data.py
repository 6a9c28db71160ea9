"""Test PII detection against reference regexes. All addresses, logins and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightloom.llm import personal_data
from freightloom.llm.personal_data import BASE_PII_TYPES, scan
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import values


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@...--  ++()_%aZ0159é😀٣\n",
    "255",
    "256",
    "0001",
    "10.2.",
    "1.2.3.4",
    "x@y.z",
    "4111 1111-1111 1111",
    "4012888888881881",
    "+1 (555) 010",
    "+49301234",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_pii_spans_equal_validated_regex_matches(text):
    assert [span for span in scan(text) if span.kind in BASE_PII_TYPES] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    ("before", "value", "after", "kind"),
    [
        ("Write to ", "jo.doe [AT] example [dot] org", ".", "spelled_email"),
        ("from ", "2001:db8::8a2e:7334", ", then", "ipv6"),
        ("(", "https://jo:hunter2@localhost/inbox", ").", "url"),
        ("see ", "http://example.org/reset?x=1&user=jo", " now", "url"),
        ("Phone no.: ", "(030) 555-0100", ".", "local_phone"),
        ("IBAN ", "GB82 WEST 1234 5698 7654 32", " is mine", "iban"),
        ("my account number is ", "0012 3456 789", " ok", "account"),
        ("SSN: ", "000-12-3456", "", "account"),
        ("Passport #", "X0000001", ".", "account"),
    ],
)
def test_detects_additional_pii_by_format_and_context(before, value, after, kind):
    assert scan(before + value + after) == [(kind, len(before), len(before + value))]


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org/a@b?page=2",
        "at 12:30:45, std::abs and a::b",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "accounts 12345678, account for 1234567, account 12345",
        "hotel 030 555 0100",
        "meet (at) noon",
        "1." + "9" * 5000 + ".1.1",
    ],
    ids=range(7),
)
def test_no_false_positives_on_pii_like_text(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a@",
        "1.",
        "1 ",
        "+1",
        "a:",
        "http://",
        "tel ",
        "iban ",
        "ssn-",
        "ssn:a-",
        "(at)",
        "a",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    scan(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_spans_use_code_point_offsets_and_redaction_preserves_other_text(spark):
    pii_text = "😀 4111111111111111@example.org, 10.0.0.1 or +1 (555) 010-0199."
    redacted_text = "😀 <EMAIL>, <IP> or <PHONE>."
    long_text = generate_text(1, 50_000)
    docs = documents(spark, [(1, pii_text), (2, long_text + pii_text), *EDGE_CASE_ROWS])
    spans_df = docs.select("doc_id", personal_data.find_spans("text").alias("found"))
    assert values(spans_df.filter("doc_id IS DISTINCT FROM 2"), "inline(found)") == [
        ("card", 2, 18),
        ("email", 2, 30),
        ("ip", 32, 40),
        ("phone", 44, 61),
    ]
    assert_same_rows(
        docs.select("doc_id", personal_data.redact("text")).collect(),
        [(1, redacted_text), (2, long_text + redacted_text), *EDGE_CASE_ROWS],
    )
    assert documents(spark, []).select(personal_data.redact("text")).collect() == []
