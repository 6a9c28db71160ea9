"""Apply change logs idempotently, handling duplicate and late-arriving changes.

Each change contains the full record. Versions are ordered by ``changed_at``, then by
``change_seq``, and any change takes precedence over a loaded row.
"""

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.operators.dedup import keep_first
from freightloom.operators.frames import union_tables
from freightloom.operators.joins import fits_broadcast
from freightloom.operators.sieve import BloomFilter
from freightloom.sources.layout import prune_by_keys, cluster_by_range
from freightloom.sources.store import Store, WrittenTable
from freightloom.warehouse.cleaning import read_dates

# Order changes merged into the cleaned orders, and the subset not yet applied to the fact table.
MERGED_ORDER_CHANGES = "merged_order_changes"
OUT_OF_WINDOW_CHANGES = "changes_outside_window"
_VERSION = "struct(changed_at, change_seq)"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key."""
    keyed_changes = changes.filter(f"{key} IS NOT NULL")
    return keep_first(keyed_changes, [key], ["changed_at DESC", "change_seq DESC"])


def get_newer_changes(
    batch: DataFrame, applied: DataFrame | None, key: str
) -> DataFrame:
    """Return the batch's latest change per key, if newer than those already applied."""
    latest = get_latest_changes(batch, key)
    if applied is None:
        return latest
    existing = prune_by_keys(applied, batch, key).join(
        batch.select(key).distinct(), key, "left_semi"
    )
    max_versions = existing.groupBy(key).agg(*named(_to_beat=f"max({_VERSION})"))
    newer = latest.join(max_versions, key, "left").filter(
        f"_to_beat IS NULL OR {_VERSION} > _to_beat"
    )
    return newer.selectExpr(*batch.columns)


def get_null_key_changes(
    batch: DataFrame, quarantined: DataFrame | None, key: str
) -> DataFrame:
    """Return the batch's distinct null-key changes that are not already quarantined."""
    null_keys = batch.filter(f"{key} IS NULL").distinct()
    if quarantined is None:
        return null_keys
    return null_keys.join(
        prune_by_keys(quarantined, null_keys, "change_seq"), "change_seq", "left_anti"
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert by key, replacing matched rows in full. Both inputs must have one row per key."""
    return union_tables([target.join(updates.select(key), key, "left_anti"), updates])


class ChangeLog:
    """Tracks a store's applied and quarantined changes for one entity type."""

    def __init__(self, store: Store, entity: str, applied: str | None = None):
        self.store = store
        self.key = f"{entity}_id"
        self.applied = applied or f"applied_{entity}_changes"
        self.quarantine = f"{entity}_changes_without_id"

    def write_batch(self, batch: DataFrame) -> tuple[DataFrame, list[WrittenTable]]:
        """Write a batch without publishing; return its accepted changes and tables to publish."""
        store = self.store
        newer = get_newer_changes(read_dates(batch), store.get(self.applied), self.key)
        null_keys = get_null_key_changes(batch, store.get(self.quarantine), self.key)
        written = store.write_all(
            {
                self.applied: newer.sortWithinPartitions(self.key),
                self.quarantine: null_keys,
            }
        )
        return store.read(written[self.applied]), list(
            map(store.appended, written.values())
        )

    def compact(self) -> None:
        """Drop superseded changes and compact small files, preserving current versions."""
        latest = get_latest_changes(self.store[self.applied], self.key)
        self.store.stored(self.applied, cluster_by_range(latest, [self.key]))


class MergeOnReadOrders(ChangeLog):
    """A merge-on-read order table that accepts changes without being rewritten.

    Corrections affect orders of any age, so rewriting the partitions that a batch touches would
    rewrite nearly all of them. Instead, the loaded orders are left unchanged, each batch appends
    its accepted changes, and the two are merged at read time. Orders are stored uncleaned so
    that the date repair is applied to each version exactly once.
    """

    LOADED = "loaded_orders"

    def __init__(self, store: Store):
        super().__init__(store, "order")

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of changes atomically."""
        _, tables = self.write_batch(batch)
        self.store.publish(tables)

    def versions(self, of: DataFrame | None = None) -> DataFrame:
        """Return each order's published version, optionally limited to the order IDs in ``of``."""

        def read_filtered(name: str) -> DataFrame:
            if of is None:
                return self.store[name]
            candidates = prune_by_keys(self.store[name], of, self.key)
            if not fits_broadcast(of):
                candidates, _ = BloomFilter.of_keys(of, [self.key]).split(candidates)
            return candidates.join(of.select(self.key), self.key, "left_semi")

        if self.applied not in self.store:
            return read_filtered(self.LOADED)
        latest = get_latest_changes(read_filtered(self.applied), self.key)
        return upsert_rows(read_filtered(self.LOADED), latest, self.key)
