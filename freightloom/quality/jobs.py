"""Data quality jobs for the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightloom.operators.frames import union_with_source_label
from freightloom.quality import duplicates, links, profiling, repair_log, validation
from freightloom.schemas import RAW_TABLES
from freightloom.session import run_concurrently
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables, open_tables


def validate_source_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every raw row, store the violations, and return failure counts per rule.

    With ``strict``, an unparseable date fails the run after the violations have been stored.
    """
    raw_tables = InputTables(spark, input_dir).checked()
    violations = {
        f"{table}_violations": validation.find_violations(raw_tables[table], table)
        for table in raw_tables
    }
    store = Store(spark, output_dir).save(**violations)
    summary = validation.summarize_violations(
        {table: store[f"{table}_violations"] for table in RAW_TABLES}
    )
    if strict:
        validation.raise_on_blocking_failures(summary)
    return summary


def profile_source_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls, blanks, distinct values and spelling variants in every raw column."""
    raw_tables = open_tables(spark, input_dir)
    return profiling.profile_tables(
        {table: raw_tables[table].drop("load_seq") for table in RAW_TABLES}
    )


def duplicate_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate business keys and the columns where deduplication discards values."""
    raw_tables = open_tables(spark, input_dir)
    actions = {
        table: partial(duplicates.repeated_keys, raw_tables[table], table)
        for table in RAW_TABLES
    }
    return union_with_source_label(run_concurrently(spark, actions), "table_name")


def orphan_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly check every foreign key and return the violations.

    Valid and quarantined rows are stored in separate partitions.
    """
    raw_tables = open_tables(spark, input_dir)
    store = Store(spark, output_dir).save(
        **{
            f"{table}_checked": links.check_foreign_keys(raw_tables, table)
            for table in RAW_TABLES
        }
    )
    violations = {
        table: store[f"{table}_checked"]
        .filter(f"{links.VALIDATION_STATUS_COLUMN} = 'quarantined'")
        .selectExpr("load_seq", "inline(broken_links)")
        for table in RAW_TABLES
    }
    return union_with_source_label(violations, "table_name")


def mistyped_order_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest matches for unknown product and supplier ids before their orders are dropped."""
    raw_tables = open_tables(spark, input_dir)
    suggestions = {
        key: links.suggest_parent_keys(
            raw_tables["raw_orders"], raw_tables[parent_table], key
        )
        for key, parent_table in links.FOREIGN_KEYS["raw_orders"].items()
    }
    return union_with_source_label(suggestions, "column_name")


def order_repair_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return an audit log of the order values changed by cleaning."""
    raw_tables = open_tables(spark, input_dir)
    log_df = repair_log.build_order_repair_log(
        raw_tables["raw_orders"],
        raw_tables["raw_products"],
        raw_tables["raw_suppliers"],
    )
    return Store(spark, output_dir).stored("order_repair_log", log_df)
