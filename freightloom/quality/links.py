"""Strict referential integrity checks for the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.text import trim_upper
from freightloom.operators.dedup import keep_first
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.operators.orphans import mark_orphans
from freightloom.quality.duplicates import BUSINESS_KEY_COLUMNS, with_business_key
from freightloom.sources.store import PARTITION_PREFIX

# For each table, maps its foreign key columns to the parent tables they reference.
FOREIGN_KEYS = {
    "raw_products": {"supplier_id": "raw_suppliers"},
    "raw_suppliers": {},
    "raw_orders": {"product_id": "raw_products", "supplier_id": "raw_suppliers"},
    "raw_inventory": {"product_id": "raw_products"},
    "raw_incidents": {"order_id": "raw_orders"},
}
VALIDATION_STATUS_COLUMN = f"{PARTITION_PREFIX}verdict"
_FK_VIOLATIONS_TYPE = (
    "ARRAY<STRUCT<column_name STRING, key_value STRING, reason STRING>>"
)


def check_foreign_keys(raw_tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Keep the first row per business key and add its foreign key violations as ``broken_links``.

    All source columns are preserved. ``VALIDATION_STATUS_COLUMN``, 'passed' or 'quarantined',
    splits the stored table into two partitions whose union is exactly the deduplicated input.
    """
    df = keep_first(
        with_business_key(raw_tables[table], table), BUSINESS_KEY_COLUMNS, ["load_seq"]
    ).drop(*BUSINESS_KEY_COLUMNS)
    columns = df.columns
    salting = SaltingStrategy(raw_tables[table], "load_seq")
    violation_exprs = []
    for key, parent_table in FOREIGN_KEYS[table].items():
        df = mark_orphans(
            df,
            raw_tables[parent_table],
            key,
            f"_broken_{key}",
            strict=True,
            spread=salting,
        )
        reason_expr = f"if({key} IS NULL, 'null_key', 'unknown_key')"
        violation_exprs.append(
            f"if(_broken_{key}, array(struct('{key}', {key}, {reason_expr})), array())"
        )
    array_exprs = (
        f"CAST({expr} AS {_FK_VIOLATIONS_TYPE})"
        for expr in violation_exprs or ["array()"]
    )
    checked_df = df.selectExpr(
        *columns, f"concat({', '.join(array_exprs)}) AS broken_links"
    )
    return with_columns(
        checked_df,
        **{
            VALIDATION_STATUS_COLUMN: "if(size(broken_links) = 0, 'passed', 'quarantined')"
        },
    )


def suggest_parent_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each unmatched, non-null key with its ``row_count`` and a suggested parent id.

    Ids match if they differ only in case, punctuation, whitespace or leading zeros in a number.
    ``candidates`` counts the matching parent ids; ``suggested_id`` is set only for a unique match.
    """
    alphanumeric_expr = rf"regexp_replace({trim_upper(key)}, r'[^\p{{L}}\p{{N}}]', '')"
    normalized_key_expr = rf"nullif(regexp_replace({alphanumeric_expr}, r'(?<![0-9])0+(?=[0-9])', ''), '')"
    parent_keys = parent_df.select(key).distinct()
    child_key_counts = (
        child_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named(row_count="count(*)"))
    )
    candidates = parent_keys.groupBy(*named(likeness=normalized_key_expr)).agg(
        *named(candidates="count(*)", candidate=f"min({key})")
    )
    unmatched_keys = with_columns(
        child_key_counts.join(parent_keys, key, "left_anti"),
        likeness=normalized_key_expr,
    )
    return lookup_join(
        unmatched_keys,
        candidates,
        ["likeness"],
        spread=SaltingStrategy(unmatched_keys, key),
    ).selectExpr(
        f"{key} AS key_value",
        "row_count",
        "coalesce(candidates, 0) AS candidates",
        "CASE WHEN candidates = 1 THEN candidate END AS suggested_id",
    )
