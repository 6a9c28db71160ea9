"""Row-level validation rules for the raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import parse_date_prefix
from freightloom.functions.text import is_blank
from freightloom.operators.frames import union_with_source_label, create_literal_df
from freightloom.schemas import DECIMAL, INT, RAW_TABLE_FIELDS

BLOCKING_RULE = "unreadable"

# Column-specific rules as (rule name, failure condition). A "_read" suffix refers to the
# date parsed from that column's string value.
_COLUMN_RULES = {
    "supplier_rating": ("out_of_range", "supplier_rating NOT BETWEEN 1 AND 5"),
    "risk_score": ("out_of_range", "risk_score NOT BETWEEN 0 AND 100"),
    "on_time_delivery_rate": (
        "out_of_range",
        "on_time_delivery_rate NOT BETWEEN 0 AND 1",
    ),
    "weight_kg": ("out_of_range", "weight_kg <= 0"),
    "promised_delivery_date": (
        "before_order",
        "promised_delivery_date_read < order_date_read",
    ),
    "actual_delivery_date": (
        "before_order",
        "actual_delivery_date_read < order_date_read",
    ),
    "quantity_damaged": ("exceeds_ordered", "quantity_damaged > quantity_ordered"),
}
_RULE_KEY = ["table_name", "column_name", "rule_name"]


class ValidationFailed(ValueError):
    """Raised when a strict run finds rows that violate a blocking rule."""


@dataclass(frozen=True)
class Rule:
    column: str
    name: str
    fails_when: str


def get_table_rules(table: str) -> list[Rule]:
    rules = []
    for field in RAW_TABLE_FIELDS[table]:
        column = field.name
        if column.endswith(("_id", "_date")):
            rules.append(Rule(column, "missing", is_blank(column)))
        if column.endswith("_date"):
            unparseable_expr = f"{column}_read IS NULL AND NOT {is_blank(column)}"
            rules.append(Rule(column, BLOCKING_RULE, unparseable_expr))
        if field.dataType in (INT, DECIMAL):
            rules.append(Rule(column, "negative", f"{column} < 0"))
        if column in _COLUMN_RULES:
            rules.append(Rule(column, *_COLUMN_RULES[column]))
    return rules


def find_violations(
    df: DataFrame, table: str, rules: list[Rule] | None = None
) -> DataFrame:
    """Return each failing row once per violated rule, adding ``column_name`` and ``rule_name``."""
    rules = rules or get_table_rules(table)
    date_columns = [
        field.name for field in RAW_TABLE_FIELDS[table] if field.name.endswith("_date")
    ]
    parsed_dates = {f"{name}_read": parse_date_prefix(name) for name in date_columns}
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.name}', {rule.fails_when}" for rule in rules
    )
    checked_df = with_columns(df, **parsed_dates).selectExpr(
        "*", f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, _fails)"
    )
    return checked_df.filter("_fails").drop("_fails", *parsed_dates)


def unreadable_dates(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all non-blank date strings that cannot be parsed. Cleaning converts these to null."""
    violations = {}
    for table in RAW_TABLE_FIELDS:
        rules = [rule for rule in get_table_rules(table) if rule.name == BLOCKING_RULE]
        if rules:
            when_clauses = " ".join(
                f"WHEN '{rule.column}' THEN {rule.column}" for rule in rules
            )
            violations[table] = find_violations(
                raw_tables[table], table, rules
            ).selectExpr(
                "load_seq",
                "column_name",
                f"CASE column_name {when_clauses} END AS date_text",
            )
    return union_with_source_label(violations, "table_name")


def summarize_violations(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each table's violations to one row per rule, including rules with no failures."""
    all_violations = union_with_source_label(
        {
            table: df.select("column_name", "rule_name", "load_seq")
            for table, df in violations.items()
        },
        "table_name",
    )
    counts = all_violations.groupBy(*_RULE_KEY).agg(
        *named(failed_rows="count(*)", first_load_seq="min(load_seq)")
    )
    all_rules = create_literal_df(
        all_violations.sparkSession,
        (
            dict(zip(_RULE_KEY, (table, rule.column, rule.name)))
            for table in violations
            for rule in get_table_rules(table)
        ),
        "table_name string, column_name string, rule_name string",
    )
    return with_columns(
        all_rules.join(counts, _RULE_KEY, "left"),
        failed_rows="coalesce(failed_rows, 0)",
        blocking=f"rule_name = '{BLOCKING_RULE}' AND failed_rows IS NOT NULL",
    )


def raise_on_blocking_failures(summary: DataFrame) -> None:
    """Raise ``ValidationFailed`` if the summary shows a blocking failure."""
    error_messages = [
        f"{row.table_name}.{row.column_name} is {row.rule_name} in {row.failed_rows} rows"
        for row in summary.filter("blocking").collect()
    ]
    if error_messages:
        raise ValidationFailed("; ".join(sorted(error_messages)))
