"""Build the stored warehouse in resumable stages."""

from collections import ChainMap
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.operators.frames import (
    union_with_source_label,
    union_tables,
    create_literal_df,
)
from freightloom.operators.sieve import BloomFilter
from freightloom.quality.validation import unreadable_dates
from freightloom.schemas import BUSINESS_KEYS, CLEAN_NAMES, RAW_TABLES, SCHEMAS
from freightloom.session import run_concurrently, limit_split_size
from freightloom.sources import exports, layout
from freightloom.sources.backups import backup_name, backup_tables
from freightloom.sources.store import Store, WrittenTable
from freightloom.sources.tables import InputTables
from freightloom.warehouse import audit, cleaning
from freightloom.warehouse.changes import (
    MERGED_ORDER_CHANGES,
    OUT_OF_WINDOW_CHANGES,
    ChangeLog,
)
from freightloom.warehouse.cleaning import (
    LOAD_RUN,
    deduplicate_by_load_order,
    read_dates,
)
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import (
    AUDIT_TABLE,
    PATCH_COUNTS_KEY,
    arranged,
    apply_partial_layout,
    has_star,
    next_patch_counts,
    patch_layout,
    publish_star,
    write_star,
)
from freightloom.warehouse.tables import DIMENSIONS, STRICT, Warehouse

UNPARSEABLE_DATES = "unreadable_dates"
ROW_RECONCILIATION_TABLE = "row_accounts"

STAGES = {
    "backup": tuple(backup_name(table) for table in RAW_TABLES),
    "clean": tuple(CLEAN_NAMES.values()),
    "dimensions": DIMENSIONS,
    "fact": (FACT_TABLE,),
}
TABLE_KEYS = {
    **{CLEAN_NAMES[table]: keys for table, keys in BUSINESS_KEYS.items()},
    "dim_products": ("product_id",),
    "dim_suppliers": ("supplier_id",),
    "dim_date": ("date_sk",),
    FACT_TABLE: ("order_id",),
}
_PARTITION_DATE_COLUMNS = {"raw_orders": "order_date", "raw_inventory": "snapshot_date"}
_STANDALONE_CLEANERS = {
    "raw_products": partial(cleaning.clean_products, sifted=True),
    "raw_suppliers": cleaning.clean_suppliers,
    "raw_incidents": partial(cleaning.clean_incidents, sifted=True),
}


class RowCountMismatch(RuntimeError):
    """Raised when a cleaned row count differs from the raw count minus the known removals."""


class WarehouseBuild:
    """Back up and clean the raw tables, then build and audit the star schema before publishing it.

    Completed stages are checkpointed in a progress log next to the store's releases. A run skips
    stages already completed for the same ``inputs_id``, so rerunning a complete build is a no-op.
    """

    def __init__(
        self, store: Store, raw: Mapping[str, DataFrame], inputs_id: str | None
    ):
        self.store = store
        self.raw = raw
        self.inputs_id = inputs_id
        self.progress = Store(store.spark, store.folder, log="_progress")

    @classmethod
    def of_inputs(cls, store: Store, inputs: InputTables) -> "WarehouseBuild":
        """Create a build from a folder of raw tables, which must have their declared columns."""
        return cls(store, inputs.checked(), inputs.fingerprint())

    @classmethod
    def of_exports(cls, store: Store) -> "WarehouseBuild":
        """Create a build from the exports already loaded into the store."""
        raw = {table: store[table] for table in RAW_TABLES}
        return cls(store, raw, store.tables[exports.FILE_STATS_TABLE].folders[-1])

    def finished_stages(self) -> dict[str, int]:
        """Map each stage completed for these inputs to the run number that completed it."""
        metadata = self.progress.notes
        return (
            dict(metadata["stages"])
            if metadata and metadata["inputs"] == self.inputs_id
            else {}
        )

    def run(self, *, afresh: bool = False) -> None:
        """Run the remaining stages. With ``afresh``, rebuild everything except the backup."""
        finished = {} if afresh else self.finished_stages()
        run_number = self.progress.notes.get("run", 0) + 1
        for stage in STAGES:
            if stage not in finished:
                tables = self.write_stage(stage)
                finished[stage] = run_number
                self.progress.publish(
                    tables, inputs=self.inputs_id, run=run_number, stages=dict(finished)
                )
        if self.store.notes.get("progress") != self.progress.release:
            self._release()

    def _release(self) -> None:
        store, staged = self.store, self.progress
        audit_table = store.write(
            AUDIT_TABLE, audit.orphan_audit(staged[FACT_TABLE], staged)
        )
        # Reset the change logs: the rebuilt tables contain none of the previously applied changes.
        change_logs = (
            ChangeLog(store, "product").applied,
            MERGED_ORDER_CHANGES,
            OUT_OF_WINDOW_CHANGES,
        )
        tables = [
            *staged.tables.values(),
            audit_table,
            *store.emptied(change_logs).values(),
        ]
        publish_star(store, tables, progress=staged.release, **{STRICT: False})

    def write_stage(self, stage: str) -> Iterable[WrittenTable]:
        if stage == "backup":
            backup_tables(self.store, {table: self.raw[table] for table in RAW_TABLES})
            return []
        with limit_split_size(self.store.spark) if stage == "clean" else nullcontext():
            return self.store.write_all(self.stage_tables(stage)).values()

    def stage_tables(self, stage: str) -> dict[str, DataFrame]:
        if stage == "clean":
            raw = {
                table: self.raw[table].selectExpr(*SCHEMAS[table].names)
                for table in RAW_TABLES
            }
            return _derive_missing_clean_tables(Warehouse(raw)) | {
                UNPARSEABLE_DATES: unreadable_dates(raw)
            }
        cleaned = Warehouse({name: self.progress[name] for name in STAGES["clean"]})
        if stage == "dimensions":
            return cleaned.dimension_tables()
        return {FACT_TABLE: cleaned.fact_by_month()}


def build_from_exports(
    store: Store, export_folder: str, labels: DataFrame | None = None
) -> None:
    """Load a folder of CSV exports, then build the warehouse from all exports loaded so far."""
    exports.load_exports(store, export_folder, labels)
    WarehouseBuild.of_exports(store).run()


def write_missing_clean_tables(
    store: Store, raw: Mapping[str, DataFrame]
) -> dict[str, WrittenTable]:
    """Return all five cleaned tables, writing any missing ones without publishing them."""
    cleaned = {name: store.tables[name] for name in STAGES["clean"] if name in store}
    if len(cleaned) < len(STAGES["clean"]):
        with limit_split_size(store.spark):
            cleaned |= store.write_all(
                _derive_missing_clean_tables(Warehouse(ChainMap(store, raw)))
            )
    return cleaned


def _derive_missing_clean_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Derive the missing cleaned tables. Callers should write them under ``limit_split_size``."""
    missing = {
        name: table for table, name in CLEAN_NAMES.items() if not warehouse.holds(name)
    }
    tables = {}
    for name, table in missing.items():
        if table in _PARTITION_DATE_COLUMNS:
            tables[name] = _clean_and_partition_by_month(warehouse, table)
        else:
            tables |= arranged(
                {name: _STANDALONE_CLEANERS[table](warehouse.tables[table])}
            )
    return tables


def _clean_and_partition_by_month(warehouse: Warehouse, table: str) -> DataFrame:
    """Clean orders or snapshots and partition them by month.

    Rows that have a unique key and are already clustered by month are not shuffled.
    """
    name = CLEAN_NAMES[table]
    df = read_dates(warehouse.tables[table])
    is_clustered = layout.month_grouped_predicate(
        df, _PARTITION_DATE_COLUMNS[table], "load_seq"
    )
    if is_clustered is None:
        deduplicated = deduplicate_by_load_order(df, table, sifted=True)
        return arranged({name: warehouse.cleaned(deduplicated, table)})[name]
    possible_duplicates, unique = BloomFilter.of_repeats(
        df, BUSINESS_KEYS[table]
    ).split(df)
    to_shuffle = unique.filter(~is_clustered).union(
        deduplicate_by_load_order(possible_duplicates, table)
    )
    return apply_partial_layout(
        name, *_clean_parts(warehouse, table, unique.filter(is_clustered), to_shuffle)
    )


def _clean_parts(
    warehouse: Warehouse, table: str, clustered: DataFrame, to_shuffle: DataFrame
) -> list[DataFrame]:
    """Clean two subsets of deduplicated orders or snapshots with a single orphan check."""
    parts = {
        "kept": layout.with_month(clustered, _PARTITION_DATE_COLUMNS[table]),
        "moved": to_shuffle,
    }
    cleaned = warehouse.cleaned(union_with_source_label(parts, "_part"), table)
    return [cleaned.filter(f"_part = '{part}'").drop("_part") for part in parts]


def build_missing_tables(store: Store, raw: Mapping[str, DataFrame]) -> None:
    """Build the cleaned tables and star schema if missing. Existing tables are not replaced."""
    tables = write_missing_clean_tables(store, raw)
    if not has_star(store):
        tables |= write_star(store, Warehouse(ChainMap(store.read_all(tables), store)))
    if any(name not in store for name in tables):
        publish_star(store, tables.values())


def table_summary(store: Store) -> DataFrame:
    """Return row and distinct business key counts per table, plus the fact's orphan counts."""
    counts = {
        name: store[name].agg(
            *named(
                row_count="count(*)",
                key_count=f"count(DISTINCT struct({', '.join(keys)}))",
            )
        )
        for name, keys in TABLE_KEYS.items()
    }
    orphan_counts = store[AUDIT_TABLE].selectExpr(
        f"'{FACT_TABLE}' AS table_name", *audit.ORPHAN_COUNTS
    )
    return union_with_source_label(counts, "table_name").join(
        orphan_counts, "table_name", "left"
    )


def clean_and_reconcile(store: Store, raw: Mapping[str, DataFrame]) -> None:
    """Publish the five cleaned tables and ``ROW_RECONCILIATION_TABLE`` if row counts reconcile.

    Removed rows are counted independently of the cleaning, so the two cross-check each other.
    """
    if has_star(store):
        raise ValueError(
            f"the star in {store.folder} rests on its cleaned tables; build it afresh"
        )
    results = run_concurrently(
        store.spark,
        {
            "written": lambda: store.write_all(arranged(Warehouse(raw).clean_tables())),
            "removals": lambda: audit.removal_counts(raw).collect(),
        },
    )
    clean_counts = dict(audit.row_counts(store.read_all(results["written"])).collect())
    reconciliation = [
        row.asDict() | {"clean_rows": clean_counts[CLEAN_NAMES[row.table_name]]}
        for row in results["removals"]
    ]
    count_cols = (*audit.REMOVAL_COUNTS, "clean_rows")
    for counts in reconciliation:
        if counts["raw_rows"] != sum(counts[column] for column in count_cols):
            raise RowCountMismatch(f"the counts don't add up: {counts}")
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in ("raw_rows", *count_cols))]
    )
    report = store.write(
        ROW_RECONCILIATION_TABLE, create_literal_df(store.spark, reconciliation, schema)
    )
    store.publish([*results["written"].values(), report])


def union_stored_with_new(
    store: Store, incoming: Mapping[str, DataFrame]
) -> tuple[int, dict[str, DataFrame]]:
    """Return the next ``load_run`` and the union of stored and incoming rows for each raw table."""
    load_run = store.notes.get(LOAD_RUN, 0) + 1
    combined = {}
    for table, df in incoming.items():
        new_rows = read_dates(df).selectExpr(
            *SCHEMAS[table].names, f"{load_run} AS {LOAD_RUN}"
        )
        all_rows = union_tables(
            [store[CLEAN_NAMES[table]].drop(layout.MONTH_PARTITION), new_rows]
        )
        combined[table] = with_columns(
            all_rows, **{LOAD_RUN: f"coalesce({LOAD_RUN}, 0)"}
        )
    return load_run, combined


def append_and_rebuild(store: Store, incoming: Mapping[str, DataFrame]) -> int:
    """Append new raw rows to the cleaned tables, clean them again and rebuild the star schema.

    Stored orders and snapshots that share no key with a new row are cleaned without a shuffle.
    Returns the ``load_run`` assigned to the new rows; the initial load is run 0.
    """
    load_run, combined = union_stored_with_new(
        store, {table: incoming[table] for table in RAW_TABLES}
    )
    warehouse = Warehouse(combined)
    cleaned = arranged(
        {
            "clean_products": warehouse.products,
            "clean_suppliers": warehouse.suppliers,
            "clean_incidents": warehouse.incidents,
        }
    )
    for table in _PARTITION_DATE_COLUMNS:
        bloom_filter = BloomFilter.of_keys(
            read_dates(incoming[table]), BUSINESS_KEYS[table]
        )
        possible_duplicates, unaffected = bloom_filter.split(combined[table])
        parts = _clean_parts(
            warehouse,
            table,
            unaffected,
            deduplicate_by_load_order(possible_duplicates, table),
        )
        cleaned[CLEAN_NAMES[table]] = patch_layout(store, CLEAN_NAMES[table], *parts)
    with limit_split_size(store.spark):
        clean_tables = store.write_all(cleaned)
    star_tables = write_star(
        store, Warehouse.of_store(store, store.read_all(clean_tables))
    )
    tables = clean_tables | star_tables | store.emptied([OUT_OF_WINDOW_CHANGES])
    patch_counts = next_patch_counts(
        store, [CLEAN_NAMES[table] for table in _PARTITION_DATE_COLUMNS]
    )
    publish_star(
        store, tables.values(), **{LOAD_RUN: load_run, PATCH_COUNTS_KEY: patch_counts}
    )
    return load_run
