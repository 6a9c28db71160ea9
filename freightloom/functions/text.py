"""String normalization for names and codes. Trimming removes spaces only, never tabs."""

_WORD_CHARACTER = r"\p{L}\p{N}"


def _convert_case(function: str, text: str) -> str:
    # Without a collation, Spark's case conversion of non-ASCII text depends on the JVM locale.
    return f"CAST({function}({text} COLLATE UNICODE) AS STRING)"


def lower(text: str) -> str:
    return _convert_case("lower", text)


def trim_lower(text: str) -> str:
    return lower(f"trim({text})")


def trim_upper(text: str) -> str:
    return _convert_case("upper", f"trim({text})")


def title_case(text: str) -> str:
    """Capitalize each alphanumeric token: ``o'dell-BAY`` becomes ``O'Dell-Bay``.

    Spark's ``initcap`` treats only spaces as word boundaries.
    """
    tokens = (
        f"regexp_extract_all({text}, r'[{_WORD_CHARACTER}]+|[^{_WORD_CHARACTER}]+', 0)"
    )
    capitalized = f"{_convert_case('upper', 'left(run, 1)')} || {_convert_case('lower', 'substr(run, 2)')}"
    token_expr = f"if(run RLIKE r'^[{_WORD_CHARACTER}]', {capitalized}, run)"
    return f"array_join(transform({tokens}, run -> {token_expr}), '')"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or contains only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def surrogate_key(business_key: str) -> str:
    """Hash a business key with MD5 in UUID format. Stable across tables and runs; null if null."""
    key = f"binary(md5({business_key}))"
    for hyphen_position in (9, 14, 19, 24):
        key = f"overlay({key} PLACING binary('-') FROM {hyphen_position} FOR 0)"
    return f"string({key})"


def pack_key(key: str) -> str:
    """Pack a surrogate key into 16 bytes for shuffles. Other text is padded to avoid collisions."""
    uuid_pattern = "-".join(f"[0-9a-f]{{{digits}}}" for digits in (8, 4, 4, 4, 12))
    is_digest = f"octet_length({key}) = 36 AND {key} RLIKE '^{uuid_pattern}'"
    return (
        f"if({is_digest}, unhex(replace({key}, '-')), binary(concat({key}, space(17))))"
    )
