"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates stray quotes and accepts numbers such as ``1e3`` or ``1,200``, so a
malformed line would load as plausible data. These expressions reject it instead.
"""

from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegerType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Accepted format for each non-string type.
TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    BooleanType: r"(?i:true|false)",
}


def extract_raw_fields(line: str) -> str:
    """Split a line into raw fields, quotes included, stopping at the first invalidly quoted one."""
    return (
        f"""CASE WHEN contains({line}, '"')"""
        f" THEN regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}', 1)"
        f" ELSE split({line}, ',') END"
    )


def is_well_quoted(line: str, fields: str) -> str:
    """Check whether ``extract_raw_fields`` consumed the entire line."""
    return f"(array_join({fields}, ',') = {line})"


def unquote_fields(fields: str) -> str:
    """Unquote and unescape fields. An empty field becomes null; a quoted empty one, ``''``."""
    return f"""transform({fields}, field -> CASE
        WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        WHEN field != '' THEN field END)"""


def parse_typed_value(text: str, data_type: DataType) -> str:
    """Cast text to ``data_type``, returning null on an invalid format or overflow."""
    pattern = TYPE_PATTERNS.get(type(data_type))
    if pattern is None:
        return text
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {cast_expr} END"
