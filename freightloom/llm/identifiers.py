"""Parsers that extract the identifier around or after an anchor in lowercase ASCII text.

Each returns the parsed span and whether it is valid, or ``None`` if the format does not match.
"""

import ipaddress
from string import ascii_lowercase, digits
from typing import NamedTuple

OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "sftp://",
    "ssh://",
    "smtp://",
    "imap://",
    "ldap://",
    "postgres://",
    "postgresql://",
    "mysql://",
    "mongodb://",
    "redis://",
)
PHONE_KEYWORDS = ("tel", "telephone", "telefon", "phone", "mobile", "fax")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "kontonummer",
    "compte",
    "cuenta",
    "ssn",
    "social security",
    "passport",
    "customer id",
    "user id",
    "tax id",
)
_DOT_VARIANTS = (".", "[dot]", "(dot)", "{dot}", " [dot] ", " (dot) ", " {dot} ")
# Words that may appear between a keyword and its value.
_FILLER_WORDS = ("number", "no", "nr", "id", "is")
# Query parameters that make a URL personally identifiable.
_PERSONAL_PARAMETERS = {
    "email",
    "user",
    "username",
    "user_id",
    "account",
    "phone",
    "password",
}

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_HEX_DIGITS = _DIGITS | set("abcdef")
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#[]@!$&()*+,;=%")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_MAX_IBAN_LENGTH = 34

IPV6_ANCHORS = tuple(f":{digit}" for digit in sorted(_HEX_DIGITS))


class Anchor(NamedTuple):
    """The span of an anchor match. ``floor`` is the lower bound for backward scans."""

    start: int
    end: int
    floor: int


class ParseResult(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


def email(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse an email address: a local part, an at sign and a domain of at least two labels."""
    return _parse_email_address(text, anchor, (".",))


def spelled_email(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse an obfuscated email address, such as ``name [at] example [dot] org``."""
    start = _scan_backward(text, anchor.start, " ", anchor.floor)
    end = _scan_forward(text, anchor.end, " ")
    return _parse_email_address(text, Anchor(start, end, anchor.floor), _DOT_VARIANTS)


def _parse_email_address(
    text: str, at_sign: Anchor, separators: tuple[str, ...]
) -> ParseResult | None:
    start = _scan_backward(text, at_sign.start, _LOCAL_PART_CHARS, at_sign.floor)
    labels, end = _scan_fields(text, at_sign.end, _DOMAIN_LABEL_CHARS, separators)
    return (
        ParseResult(start, end) if start < at_sign.start and len(labels) > 1 else None
    )


def ip_address(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse a dotted-quad IPv4 address; valid if no octet exceeds 255."""
    start = _scan_backward(text, anchor.start, _DIGITS, anchor.floor)
    parts, end = _scan_fields(text, start, _DIGITS, (".",), most=4)
    if len(parts) < 4:
        return None
    octets = [part.lstrip("0").zfill(3) for part in parts]
    return ParseResult(
        start, end, all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def ipv6_address(text: str, anchor: Anchor) -> ParseResult:
    """Parse an IPv6 address; valid if well formed with at least three explicit groups."""
    allowed = _ALPHANUMERIC | {":"}
    start = _scan_backward(text, anchor.start, allowed, anchor.floor)
    end = _scan_forward(text, anchor.end, allowed)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, sum(map(bool, text[start:end].split(":"))) >= 3)


def card_number(text: str, anchor: Anchor) -> ParseResult:
    """Parse a card number, allowing single spaces or hyphens between digits.

    It is valid if it has 16 to 19 digits and passes the Luhn check.
    """
    groups, end = _scan_fields(text, anchor.start, _DIGITS, (" ", "-"))
    number = "".join(groups)
    return ParseResult(
        anchor.start, end, 16 <= len(number) <= 19 and _passes_luhn(number)
    )


def _passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) << (index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def phone_number(text: str, anchor: Anchor) -> ParseResult:
    """Parse a phone number with a leading plus sign; valid with 8 to 15 digits.

    Spaces, dots, hyphens and parentheses are allowed as separators.
    """
    end, n_digits = _scan_phone_digits(text, anchor.start + 1)
    return ParseResult(anchor.start, end, 8 <= n_digits <= 15)


def cued_phone_number(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse a national phone number after a keyword such as ``phone``; valid with 7 to 15 digits."""
    if (start := _find_value_start(text, anchor)) is None:
        return None
    end, n_digits = _scan_phone_digits(text, start)
    return ParseResult(start, end, 7 <= n_digits <= 15)


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(str.isdigit, number))


def personal_url(text: str, anchor: Anchor) -> ParseResult:
    """Parse a URL; valid if it contains credentials or a personally identifying query parameter."""
    rest = text[anchor.end : _scan_forward(text, anchor.end, _URL_CHARS)].rstrip(
        ".,;:!?)]"
    )
    location, _, query = rest.partition("#")[0].partition("?")
    query_params = (parameter.partition("=") for parameter in query.split("&"))
    is_personal = "@" in location.partition("/")[0] or any(
        name in _PERSONAL_PARAMETERS and value for name, _, value in query_params
    )
    return ParseResult(anchor.start, anchor.end + len(rest), is_personal)


def iban(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse the longest sequence of groups after the keyword that passes the IBAN mod-97 check."""
    if (start := _find_value_start(text, anchor)) is None:
        return None
    groups, end = _scan_fields(
        text, start, _ALPHANUMERIC, (" ",), most=_MAX_IBAN_LENGTH // 4 + 1
    )
    while groups and not _is_iban("".join(groups)):
        end -= len(groups.pop()) + 1
    return ParseResult(start, end) if groups else None


def _is_iban(code: str) -> bool:
    if not (
        15 <= len(code) <= _MAX_IBAN_LENGTH
        and code[:2].isalpha()
        and code[2:4].isdigit()
    ):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def account_number(text: str, anchor: Anchor) -> ParseResult | None:
    """Parse an ID after a keyword such as ``account`` or ``passport``; valid with 6 or more digits."""
    if (start := _find_value_start(text, anchor)) is None:
        return None
    groups, end = _scan_fields(text, start, _ALPHANUMERIC, ("-", "/"))
    if groups and groups[-1].isdigit():
        _, end = _scan_fields(text, end - 1, _DIGITS, (" ",))
    n_digits = sum(map(str.isdigit, text[start:end]))
    return ParseResult(start, end, n_digits >= 6) if n_digits else None


def _find_value_start(text: str, keyword: Anchor) -> int | None:
    """Return the offset of the value after a keyword, or ``None`` if the keyword is part of a word."""
    if (
        text[keyword.start - 1 : keyword.start] in _LETTERS
        or text[keyword.end : keyword.end + 1] in _LETTERS
    ):
        return None
    start = _scan_forward(text, keyword.end, _KEYWORD_SEPARATORS)
    while (
        text[start : (end := _scan_forward(text, start, _ALPHANUMERIC))]
        in _FILLER_WORDS
    ):
        start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    return start


def _scan_fields(
    text: str,
    start: int,
    allowed: frozenset,
    separators: tuple[str, ...],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Scan up to ``most`` fields of allowed characters, delimited by single separators.

    Return the fields and the end offset of the last one.
    """
    fields, end = [], start
    while (
        len(fields) != most
        and (field_end := _scan_forward(text, start, allowed)) > start
    ):
        fields.append(text[start:field_end])
        end = field_end
        start = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )
    return fields, end


def _scan_forward(text: str, position: int, allowed: frozenset | str) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset | str, lower_bound: int
) -> int:
    while position > lower_bound and text[position - 1] in allowed:
        position -= 1
    return position
