"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. For each
anchor, a small parser from ``identifiers`` finds the boundaries of the value and validates it.
"""

from collections import defaultdict
from functools import cache
from string import digits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from freightloom.llm import identifiers
from freightloom.llm.runtime import apply_text_udf

# Anchors and parser for each PII type. Spans are returned in this order.
_RULES = {
    "email": (["@"], identifiers.email),
    "ip": (
        [f"{left}.{right}" for left in digits for right in digits],
        identifiers.ip_address,
    ),
    "card": (list(digits), identifiers.card_number),
    "phone": ([f"+{digit}" for digit in digits], identifiers.phone_number),
    "spelled_email": (identifiers.OBFUSCATED_AT_SIGNS, identifiers.spelled_email),
    "ipv6": (identifiers.IPV6_ANCHORS, identifiers.ipv6_address),
    "url": (identifiers.SCHEMES, identifiers.personal_url),
    "local_phone": (identifiers.PHONE_KEYWORDS, identifiers.cued_phone_number),
    "iban": (["iban"], identifiers.iban),
    "account": (identifiers.ACCOUNT_KEYWORDS, identifiers.account_number),
}
PII_TYPES = tuple(_RULES)
# PII types that can be detected from their standard format alone.
BASE_PII_TYPES = PII_TYPES[:4]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for pii_type, (anchors, parse) in _RULES.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((pii_type, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> list[Span]:
    """Return the PII spans in a text, ordered by type and then by position.

    Input consumed by a parser is not rescanned for that type, even if validation fails. As a
    result, spans of the same type never overlap, no part of a rejected number is retried, and
    the scan runs in linear time.
    """
    # All identifiers are ASCII, so scan a lowercase ASCII copy that has the same offsets.
    normalized = text.encode("ascii", "replace").lower().decode()
    spans_by_type: dict[str, list[Span]] = {pii_type: [] for pii_type in PII_TYPES}
    cursors = dict.fromkeys(PII_TYPES, 0)
    for last_idx, (length, parsers) in _build_automaton().iter(normalized):
        start = last_idx + 1 - length
        for pii_type, parse in parsers:
            if start < cursors[pii_type]:
                continue
            if result := parse(
                normalized, identifiers.Anchor(start, last_idx + 1, cursors[pii_type])
            ):
                cursors[pii_type] = result.end
                if result.is_valid:
                    spans_by_type[pii_type].append(
                        Span(pii_type, result.start, result.end)
                    )
    return [span for spans in spans_by_type.values() for span in spans]


def find_spans(text: Column | str) -> Column:
    """Return an array column of PII spans (``kind``, ``start``, ``end``), empty for null text.

    Offsets are in code points and ``end`` is exclusive. Spans of different types may overlap.
    """

    def scan_batch(texts: list[bytes]) -> list[list[Span]]:
        return [scan(text.decode(errors="replace")) for text in texts]

    return apply_text_udf(
        text, scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )


def redact(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the first span, or of the longest if
    they start at the same offset. Nulls and texts without PII are returned unchanged.
    """

    def redact_batch(texts: list[bytes]) -> list[str | None]:
        return [_redact_text(text.decode(errors="replace")) for text in texts]

    return coalesce(apply_text_udf(text, redact_batch, "string"), text)


def _redact_text(text: str) -> str | None:
    parts, cursor = [], 0
    for span in sorted(scan(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None
