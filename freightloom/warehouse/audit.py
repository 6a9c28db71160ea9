"""Data quality checks for the star schema and its source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.operators.frames import union_with_source_label
from freightloom.operators.joins import SaltingStrategy
from freightloom.operators.orphans import mark_orphans
from freightloom.schemas import RAW_TABLES
from freightloom.sources.scratch import materialize
from freightloom.warehouse.cleaning import deduplicate_by_load_order
from freightloom.warehouse.dimensions import dim_date
from freightloom.warehouse.fact import ROW_WEIGHT

ORPHAN_COUNTS = ("orphan_product_keys", "orphan_supplier_keys", "orphan_date_keys")
REMOVAL_COUNTS = (
    "duplicates_removed",
    "unknown_product_removed",
    "unknown_supplier_removed",
)

# The fact table's string-typed join key for each dimension, in the order of ORPHAN_COUNTS.
_DIMENSION_JOIN_KEYS = {
    "dim_products": "product_sk",
    "dim_suppliers": "supplier_sk",
    "dim_date": "string(unix_date(date_sk))",
}
# The master tables that each raw table is validated against during cleaning.
REFERENCED_MASTERS = {
    "raw_orders": ("product", "supplier"),
    "raw_inventory": ("product",),
}


def orphan_audit(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """One row: the fact's size, its rows without a match in each dimension, and ``passed``.

    A null key is always an orphan. The fact is read once and nothing is joined: fact and
    dimensions meet in one aggregation by key, which a hot key cannot unbalance. A row with a
    ``ROW_WEIGHT`` counts that many times. Without ``dim_date``, the calendar is built from the
    fact's own dates.
    """
    stack_args = ", ".join(
        f"{index}, {key}" for index, key in enumerate(_DIMENSION_JOIN_KEYS.values())
    )
    weight = ROW_WEIGHT if ROW_WEIGHT in fact_df.columns else "1"
    keys_df = fact_df.selectExpr(
        f"stack({len(_DIMENSION_JOIN_KEYS)}, {stack_args}) AS (link, key)",
        f"{weight} AS uses",
    )
    if "dim_date" not in dimensions:
        keys_df = materialize(
            keys_df.groupBy("link", "key").agg(*named(uses="sum(uses)"))
        )
        date_keys_df = keys_df.filter(
            f"link = {list(_DIMENSION_JOIN_KEYS).index('dim_date')}"
        )
        dates_df = date_keys_df.selectExpr("date_from_unix_date(int(key)) AS day")
        dimensions = {**dimensions, "dim_date": dim_date(dates_df, "day")}
    keys_df = with_columns(keys_df, known="false")
    for index, (name, key) in enumerate(_DIMENSION_JOIN_KEYS.items()):
        keys_df = keys_df.union(
            dimensions[name].selectExpr(str(index), key, "0", f"{key} IS NOT NULL")
        )
    key_counts_df = keys_df.groupBy("link", "key").agg(
        *named(uses="sum(uses)", known="bool_or(known)")
    )
    orphan_exprs = {
        name: f"coalesce(sum(uses) FILTER (WHERE link = {index} AND NOT known), 0)"
        for index, name in enumerate(ORPHAN_COUNTS)
    }
    row_count_expr = "coalesce(sum(uses) FILTER (WHERE link = 0), 0)"
    return _with_passed_flag(
        key_counts_df.agg(*named(fact_row_count=row_count_expr, **orphan_exprs))
    )


def merge_audits(first: DataFrame, second: DataFrame) -> DataFrame:
    """Combine the orphan audits of two disjoint subsets of a fact table."""
    sum_exprs = {name: f"sum({name})" for name in ("fact_row_count", *ORPHAN_COUNTS)}
    return _with_passed_flag(first.union(second).agg(*named(**sum_exprs)))


def _with_passed_flag(counts_df: DataFrame) -> DataFrame:
    return with_columns(counts_df, passed=" + ".join(ORPHAN_COUNTS) + " = 0")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_source_label(counts, "table_name")


def non_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and non-null count (``filled_rows``) per table and column."""
    reports = {}
    for name, df in tables.items():
        counts_df = df.agg(
            *named(row_count="count(*)", **{c: f"count({c})" for c in df.columns})
        )
        reports[name] = counts_df.unpivot(
            "row_count", None, "column_name", "filled_rows"
        )
    return union_with_source_label(reports, "table_name")


def flag_fk_violations(
    df: DataFrame,
    table_name: str,
    masters: Mapping[str, DataFrame],
    salting: SaltingStrategy,
) -> DataFrame:
    """Set ``no_product`` and ``no_supplier`` on raw rows that cleaning would drop as orphans."""
    flagged_df = with_columns(df, no_product="false", no_supplier="false")
    for entity in REFERENCED_MASTERS.get(table_name, ()):
        master_df = masters[f"raw_{entity}s"]
        flagged_df = mark_orphans(
            flagged_df, master_df, f"{entity}_id", f"no_{entity}", spread=salting
        )
    return flagged_df


def removal_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw table's ``raw_rows`` and the number of rows cleaning removes, by reason.

    An order that fails both foreign key checks counts only as an unknown product. Only key columns
    are read.
    """
    reports = {}
    for name in RAW_TABLES:
        salting = SaltingStrategy(raw_tables[name], "load_seq")
        deduped_df = flag_fk_violations(
            deduplicate_by_load_order(raw_tables[name], name), name, raw_tables, salting
        )
        reports[name] = deduped_df.agg(
            *named(
                kept_rows="count(*)",
                unknown_product_removed="count_if(no_product)",
                unknown_supplier_removed="count_if(no_supplier AND NOT no_product)",
            )
        )
    raw_counts_df = row_counts({name: raw_tables[name] for name in RAW_TABLES})
    return with_columns(
        raw_counts_df.join(
            union_with_source_label(reports, "table_name"), "table_name"
        ),
        duplicates_removed="row_count - kept_rows",
    ).selectExpr("table_name", "row_count AS raw_rows", *REMOVAL_COUNTS)
