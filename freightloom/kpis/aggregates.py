"""Pre-aggregated monthly history, from which every fact measure can be recomputed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns
from freightloom.kpis import measures
from freightloom.kpis.measures import FACT_MEASURES, TOTALS
from freightloom.sources import layout
from freightloom.sources.store import Store, partition_of
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import MASTER_DIMENSIONS
from freightloom.warehouse.tables import Warehouse

AGGREGATE_TABLE = "monthly_totals"
PERIOD_COLUMN = "financial_period_code"
GRAIN = (PERIOD_COLUMN, "product_category", "supplier_country", "order_status")
# Metadata key listing the star schema folders from which the stored aggregate was computed.
_SOURCE_FOLDERS_KEY = "aggregated_folders"


def build_monthly_aggregate(
    warehouse: Warehouse, months: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate additive measures (sums and counts) at ``GRAIN``, partitioned by month."""
    totals = measures.evaluate_measures(
        warehouse, list(TOTALS), GRAIN, {PERIOD_COLUMN: months}
    )
    return layout.partition_by_month(totals, PERIOD_COLUMN)


def rebuild_months(
    store: Store,
    warehouse: Warehouse,
    months: Sequence[str] | None = None,
    source_folders: Sequence[str] = (),
) -> None:
    """Rebuild the given YYYY-MM partitions (all by default), leaving the others untouched."""
    rebuilt = store.write(AGGREGATE_TABLE, build_monthly_aggregate(warehouse, months))
    table = rebuilt if months is None else store.with_partitions(rebuilt, months)
    store.publish([table], **{_SOURCE_FOLDERS_KEY: list(source_folders)})


def refresh_aggregate(store: Store, star: Store) -> None:
    """Incrementally refresh the aggregate from a stored star schema; a no-op if it is up to date.

    Written folders are immutable, so comparing their names identifies the changed fact partitions.
    A dimension change can move any row to another group, so it triggers a full rebuild.
    """
    source_folders = [
        folder
        for name in (FACT_TABLE, *MASTER_DIMENSIONS)
        for folder in star.tables[name].folders
    ]
    changed = {
        partition_of(folder)
        for folder in {*source_folders} ^ {*store.notes.get(_SOURCE_FOLDERS_KEY, ())}
    }
    if changed:
        rebuild_months(
            store,
            Warehouse(star),
            None if "" in changed else sorted(changed),
            source_folders,
        )


def compute_measures_from_aggregates(
    aggregate: DataFrame, warehouse: Warehouse, detail_from: date, by: Sequence[str]
) -> DataFrame:
    """Compute the fact measures grouped by ``calendar_year`` or by ``GRAIN`` columns.

    Full months before ``detail_from`` come from the stored aggregate, the rest from the fact table.
    """
    cutoff_month = layout.month_of(detail_from)
    history = with_columns(
        aggregate.filter(f"{layout.MONTH_PARTITION} < '{cutoff_month}'"),
        calendar_year=f"int(left({PERIOD_COLUMN}, 4))",
    )
    recent = warehouse.weighted_fact(PERIOD_COLUMN, *by).filter(
        f"{PERIOD_COLUMN} >= '{cutoff_month}'"
    )
    partial_totals = history.selectExpr(*by, *TOTALS).unionByName(
        measures.totals(recent, by)
    )
    combined = measures.with_rates(
        partial_totals.groupBy(*by).agg(*measures.rollup_exprs())
    )
    return combined.selectExpr(*by, "fact_rows", *FACT_MEASURES)
