"""Referential integrity checks between a table and its master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import materialize

MAX_BROADCAST_KEY_BYTES = 64 << 20
# Approximate overhead per entry in a broadcast table, excluding the key itself.
_ENTRY_BYTES = 64


def mark_orphans(
    df: DataFrame,
    master: DataFrame,
    key: str,
    flag_col: str,
    *,
    strict: bool = False,
    spread: SaltingStrategy | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose foreign key is missing from the master.

    By default, a row is an orphan if SQL's ``key NOT IN (master keys)`` is true: null keys are not
    flagged, no row is flagged if the master contains a null key, and every row is flagged if the
    master is empty. Spark's own ``NOT IN`` would broadcast the master regardless of its size.
    With ``strict``, every unmatched row is an orphan.

    Pass ``spread`` to salt the join if keys may be skewed. Otherwise a plain join is used, so
    downstream steps can reuse its partitioning on the join key.
    """
    joined = _join_master_keys(df, master.select(key).distinct(), key, spread)
    return joined.withColumn(flag_col, _is_orphan(master, key, strict)).drop("_known")


def drop_orphans(
    df: DataFrame,
    master: DataFrame,
    key: str,
    *,
    strict: bool = False,
    spread: SaltingStrategy | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Remove the rows that ``mark_orphans`` would flag.

    ``attributes`` must have one row per master key; its columns are added in the same join.
    """
    known = master.select(key).distinct() if attributes is None else attributes
    joined = _join_master_keys(df, known, key, spread)
    return joined.filter(~_is_orphan(master, key, strict)).drop("_known")


def drop_orphans_by_keys(
    df: DataFrame,
    master: DataFrame,
    key: str,
    spread: SaltingStrategy,
    *,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Like ``drop_orphans``, but for wide rows. Every key must occur in ``spread.like``.

    Only the distinct keys are joined to a large master. If the orphan keys fit in a broadcast,
    ``df`` is not shuffled at all. The orphan keys are materialized in ``folder``, if given.
    """
    if spread.needs_shuffle(master):
        flagged_keys = mark_orphans(
            spread.like.select(key).distinct(), master, key, "_bad", strict=strict
        )
        orphan_keys = materialize(
            flagged_keys.filter("_bad").selectExpr(f"{key} AS _offending"), folder
        )
        size_expr = f"sum(zeroifnull(octet_length(_offending)) + {_ENTRY_BYTES})"
        if (
            orphan_keys.selectExpr(size_expr).first()[0] or 0
        ) <= MAX_BROADCAST_KEY_BYTES:
            return df.join(
                broadcast(orphan_keys), expr(f"{key} <=> _offending"), "left_anti"
            )
    return drop_orphans(df, master, key, strict=strict, spread=spread)


def _join_master_keys(
    df: DataFrame, known: DataFrame, key: str, spread: SaltingStrategy | None
) -> DataFrame:
    known = known.selectExpr("*", "true AS _known")
    if spread:
        return lookup_join(df, known, [key], spread=spread)
    return df.join(known, key, "left").selectExpr(
        *dict.fromkeys(df.columns + known.columns)
    )


def _is_orphan(master: DataFrame, key: str, strict: bool) -> Column:
    if strict:
        return expr("_known IS NULL")
    # Aggregate the master once into a threshold: 1 requires a match for non-null keys, 0 (null key
    # in the master) accepts every row, and 2 (empty master) rejects every row.
    threshold = master.selectExpr(f"coalesce(min(int({key} IS NOT NULL)), 2)").scalar()
    return expr(f"int(_known IS NOT NULL OR {key} IS NULL)") < threshold
