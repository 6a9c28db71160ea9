"""Register the warehouse tables as named views for SQL users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightloom.sources.files import Location
from freightloom.sources.layout import MONTH_PARTITION
from freightloom.sources.store import Store
from freightloom.warehouse.dimensions import STAGING_VIEWS
from freightloom.warehouse.fact import FACT_TABLE, FACT_COLUMNS
from freightloom.warehouse.tables import STAR_TABLES, Warehouse

VIEWS = (*STAGING_VIEWS, *STAR_TABLES)
# The fact table plus financial_period_code. Filtering on that column prunes month partitions.
FACT_BY_MONTH = f"{FACT_TABLE}_by_month"
_DATABASE = "database"


def create_temp_views(warehouse: Warehouse, names: Sequence[str] = VIEWS) -> list[str]:
    """Create or replace the temp views whose source tables are available, and return their names.

    Each view holds its full plan and references no other view, so none can be left dangling.
    Creating the fact view also creates ``FACT_BY_MONTH``.
    """
    available_views = [
        name for name in names if warehouse.offers(_get_source_table(name))
    ]
    for name in available_views:
        if name == FACT_TABLE:
            fact_df = warehouse.fact_rows(*FACT_COLUMNS, "financial_period_code")
            fact_df.createOrReplaceTempView(FACT_BY_MONTH)
            fact_df.drop("financial_period_code").createOrReplaceTempView(FACT_TABLE)
        else:
            _build_view_df(warehouse, name).createOrReplaceTempView(name)
    return available_views


def _get_source_table(view: str) -> str:
    return STAGING_VIEWS[view].table if view in STAGING_VIEWS else view


def _build_view_df(warehouse: Warehouse, name: str) -> DataFrame:
    source_df = getattr(warehouse, _get_source_table(name).removeprefix("clean_"))
    return STAGING_VIEWS[name].of(source_df) if name in STAGING_VIEWS else source_df


def create_persistent_views(store: Store, database: str) -> list[str]:
    """Create the views in a catalog database, visible to every session that shares the catalog.

    The database is saved in the store's metadata, so jobs that update the star schema also
    refresh the views.
    """
    if store.notes.get(_DATABASE) != database:
        store.publish([], **{_DATABASE: database})
    return refresh_persistent_views(store)


def refresh_persistent_views(store: Store) -> list[str]:
    """Recreate the persistent views, one at a time, to read exactly the store's current folders."""
    if _DATABASE not in store.notes:
        return []
    spark = store.spark
    database = _quote_identifier(store.notes[_DATABASE])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    available_views = [name for name in VIEWS if _get_source_table(name) in store]
    for name in available_views:
        query = _build_snapshot_sql(store, _get_source_table(name))
        if name in STAGING_VIEWS:
            query = STAGING_VIEWS[name].sql(f"({query})")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return available_views


def _build_snapshot_sql(store: Store, table: str) -> str:
    columns = store[table].drop(MONTH_PARTITION).dtypes
    folders = store.tables[table].folders
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns
        )
        return f"SELECT {null_columns} WHERE false"
    path_glob = f"{Location(store.spark, store.folder).url()}/{{{','.join(folders)}}}"
    return f"SELECT {', '.join(name for name, _ in columns)} FROM parquet.{_quote_identifier(path_glob)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
