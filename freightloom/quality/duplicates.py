"""Detect duplicate business keys and the conflicts that keep-first deduplication discards."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import parse_date_prefix
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.schemas import BUSINESS_KEYS, RAW_TABLE_FIELDS
from freightloom.sources.scratch import materialize

BUSINESS_KEY_COLUMNS = ["_key_id", "_key_date"]


def with_business_key(raw: DataFrame, table: str) -> DataFrame:
    """Add ``BUSINESS_KEY_COLUMNS`` without changing raw values. Only snapshot keys have a date."""
    id_column, *date_columns = BUSINESS_KEYS[table]
    date_expr = (
        parse_date_prefix(date_columns[0]) if date_columns else "CAST(NULL AS DATE)"
    )
    return with_columns(raw, _key_id=id_column, _key_date=date_expr)


def repeated_keys(raw: DataFrame, table: str) -> DataFrame:
    """Report the row count, distinct variant count and differing columns for each duplicate key.

    Duplicates are detected on the key alone, so only that small subset is compared on all columns.
    Identical rows are aggregated before the shuffle, and no group is collected into a list.
    """
    columns = sorted(field.name for field in RAW_TABLE_FIELDS[table])
    keyed_df = with_business_key(raw, table)
    duplicate_keys = materialize(
        keyed_df.groupBy(*BUSINESS_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    variants = (
        lookup_join(
            keyed_df,
            duplicate_keys,
            BUSINESS_KEY_COLUMNS,
            "left_semi",
            nulls_match=True,
            spread=SaltingStrategy(keyed_df, "load_seq"),
        )
        .groupBy(*BUSINESS_KEY_COLUMNS, *columns)
        .agg(*named(copies="count(*)", first_seq="min(load_seq)"))
    )
    differing_column_exprs = (
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in columns
    )
    report = variants.groupBy(*BUSINESS_KEY_COLUMNS).agg(
        *named(
            kept_load_seq="min(first_seq)",
            business_id="_key_id",
            snapshot_date="_key_date",
            copies="sum(copies)",
            variants="count(*)",
            differing_columns=f"concat_ws(',', {', '.join(differing_column_exprs)})",
        )
    )
    return report.drop(*BUSINESS_KEY_COLUMNS)
