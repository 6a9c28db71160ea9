"""Entry points that work on export folders, databases, streams and built warehouses."""

import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from freightloom.kpis import aggregates
from freightloom.kpis.measures import MEASURES, evaluate_measures
from freightloom.operators.frames import create_literal_df
from freightloom.plans import build
from freightloom.schemas import RAW_TABLES
from freightloom.sources import backups, exports
from freightloom.sources.database import Database
from freightloom.sources.store import PARTITION_PREFIX, Store
from freightloom.sources.tables import InputTables
from freightloom.streaming.arrivals import (
    FactRowStream,
    IncidentMatchStream,
    ReorderAlertStream,
)
from freightloom.streaming.base import StreamJob
from freightloom.streaming.changes import (
    ActiveOrderStream,
    HourlyActivityStream,
    KpiStream,
)
from freightloom.streaming.exports import ExportIngestStream
from freightloom.warehouse.audit import row_counts
from freightloom.warehouse.tables import Warehouse


def load_exports(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Load a folder of CSV exports into typed tables and return line counts per file."""
    store = Store(spark, output_dir)
    exports.load_exports(store, export_dir)
    return exports.read_file_stats(store)


def build_from_exports(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Load, back up and clean a folder of CSV exports, then write and audit the star schema."""
    store = Store(spark, output_dir)
    build.build_from_exports(store, export_dir)
    return build.table_summary(store)


def back_up(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Back up the raw tables that have no backup yet and return row counts for all backups."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    backups.backup_tables(store, inputs.as_stored(RAW_TABLES))
    return row_counts(
        {table: store[backups.backup_name(table)] for table in RAW_TABLES}
    )


def restore(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Replace a working table, such as raw_products, with its backup in the same folder."""
    store = Store(spark, output_dir)
    backups.restore_table(store, table)
    return store[table]


def read_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read a table from an output folder's current release."""
    return Store(spark, output_dir)[table]


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact the small files that a table has accumulated from incremental loads."""
    store = Store(spark, output_dir)
    partition_columns = [
        name for name in store[table].columns if name.startswith(PARTITION_PREFIX)
    ]
    return store.stored(table, store[table].hint("rebalance", *partition_columns))


def unused_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the data folders that the current release does not reference. Nothing is deleted."""
    folders = Store(spark, output_dir).unused_folders()
    return create_literal_df(
        spark, ({"folder": folder} for folder in folders), "folder string"
    )


def measure(
    spark: SparkSession,
    input_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    countries: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate measures grouped by dimension attributes and filtered by the dashboard slicers."""
    slicers = {
        "supplier_country": countries,
        "calendar_year": years,
        "order_status": statuses,
    }
    return evaluate_measures(Warehouse.open(spark, input_dir), measures, by, slicers)


def rebuild_aggregate_months(
    spark: SparkSession, input_dir: str, output_dir: str, months: Sequence[str]
) -> DataFrame:
    """Recompute the given months (YYYY-MM) of the stored aggregate table."""
    store = Store(spark, output_dir)
    aggregates.rebuild_months(store, Warehouse.open(spark, input_dir), months)
    return store[aggregates.AGGREGATE_TABLE]


def extract_from_database(
    spark: SparkSession,
    url: str,
    table: str,
    first: date,
    last: date,
    date_column: str = "order_date",
    connections: int = 8,
    properties_file: str | None = None,
) -> DataFrame:
    """Read a date range from a database table over JDBC, using predicate pushdown.

    Credentials go in ``properties_file``, a JSON object, to keep them off the command line.
    """
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    return Database(url, properties, connections).read_dates(
        spark, table, date_column, first, last
    )


def follow_exports(
    spark: SparkSession, landing_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they arrive, loading each line exactly once."""
    return _run_stream_job(
        ExportIngestStream(Store(spark, output_dir)), landing_dir, every
    )


def follow_fact_rows(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Stream raw orders into fact rows, dropping duplicates no matter how late they arrive."""
    job = FactRowStream(Store(spark, output_dir), Warehouse.open(spark, input_dir))
    return _run_stream_job(job, landing_dir, every)


def follow_reorder_alerts(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert whenever incoming snapshots show stock falling to the reorder point."""
    job = ReorderAlertStream(Store(spark, output_dir), Warehouse.open(spark, input_dir))
    return _run_stream_job(job, landing_dir, every)


def follow_active_orders(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    as_of: date,
    every: str | None = None,
) -> DataFrame:
    """Keep the table of active orders current from landing order changes."""
    job = ActiveOrderStream(
        Store(spark, output_dir), Warehouse.open(spark, input_dir), as_of
    )
    return _run_stream_job(job, landing_dir, every)


def follow_kpis(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update the measures per month and status from the order change stream."""
    job = KpiStream(Store(spark, output_dir), Warehouse.open(spark, input_dir))
    return _run_stream_job(job, landing_dir, every)


def follow_hourly_activity(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    allowed_hours: int = 48,
    every: str | None = None,
) -> DataFrame:
    """Count incoming order changes per hour and status, and quarantine late-arriving ones."""
    return _run_stream_job(
        HourlyActivityStream(Store(spark, output_dir), allowed_hours),
        landing_dir,
        every,
    )


def follow_incident_matches(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    max_days: int = 90,
    every: str | None = None,
) -> DataFrame:
    """Join the incident report stream to the order stream, regardless of which arrives first."""
    job = IncidentMatchStream(Store(spark, output_dir), max_days)
    matches = _run_stream_job(job, landing_dir, every)
    job.close()
    return matches


def _run_stream_job(
    job: StreamJob, landing_dir: str, trigger_interval: str | None
) -> DataFrame:
    job.start(landing_dir, trigger_interval).awaitTermination()
    return job.result()
