"""Equi-joins that handle data skew by salting hot keys.

Nothing here forces a broadcast. Spark broadcasts a side only if its size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from freightloom.operators.frequent import heavy_values

# A key is hot if it fills half a shuffle partition. This minimum share caps the number of hot keys.
MIN_HOT_KEY_SHARE = 0.001
MAX_SALTS = 4096
CHILDREN_PER_SALT = 10_000
# Approximate ratio of in-memory size to Parquet size.
_DECOMPRESSION_FACTOR = 10


def fits_broadcast(df: DataFrame, size_factor: int = 1) -> bool:
    """Check if the optimizer's size estimate times ``size_factor`` fits the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * size_factor
        <= threshold
    )


class SaltingStrategy:
    """Detect hot join keys and define how to salt them across tasks.

    ``like`` is a proxy for the join input that is cheap to scan and has a similar key
    distribution, such as its source table. ``row_id`` is an input column that varies within a key.
    A poor choice of either can leave skew, but never changes the result. ``expected`` lists the
    keys of upcoming joins, so that a single scan finds the hot keys for all of them.
    """

    def __init__(
        self, like: DataFrame, row_id: str, expected: Sequence[tuple[str, ...]] = ()
    ):
        self.like = like
        self.row_id = row_id
        self.expected = expected
        self._is_small = fits_broadcast(like)
        self._conditions: dict[tuple[str, ...], str | None] = {}

    def needs_shuffle(self, table: DataFrame) -> bool:
        """Check if both sides of a join to ``table`` are too large to broadcast."""
        return not self._is_small and not fits_broadcast(table, _DECOMPRESSION_FACTOR)

    def is_hot(self, keys: Sequence[str], table: DataFrame) -> str | None:
        """Return a SQL predicate for the hot keys to salt in a join to ``table``, if any.

        If neither side can be broadcast, detecting hot keys requires a scan.
        """
        if not self.needs_shuffle(table):
            return None
        keys = tuple(keys)
        if keys not in self._conditions:
            self._sketch(sorted({keys, *self.expected} - self._conditions.keys()))
        return self._conditions[keys]

    def _sketch(self, key_sets: list[tuple[str, ...]]) -> None:
        # Tag each hash by replacing its low bits with the index of its key set.
        num_tags = 1 << (len(key_sets) - 1).bit_length()
        tagged_hashes = [
            f"({_key_hash(keys)} & {-num_tags} | {tag})"
            for tag, keys in enumerate(key_sets)
        ]
        hashes = self.like.selectExpr(
            f"explode(array({', '.join(tagged_hashes)})) AS hash"
        )
        min_share = max(0.5 / _shuffle_partitions(hashes), MIN_HOT_KEY_SHARE) / len(
            key_sets
        )
        heavy_hitters = heavy_values(
            hashes, "hash", min_share, error=min_share / 2
        ).collect()
        for tag, keys in enumerate(key_sets):
            hot_hashes = ", ".join(
                f"{row.hash}L" for row in heavy_hitters if row.hash % num_tags == tag
            )
            self._conditions[keys] = (
                f"{tagged_hashes[tag]} IN ({hot_hashes})" if hot_hashes else None
            )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread: SaltingStrategy | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with few rows per key. Join key types must match.

    With ``spread``, rows with hot keys are salted, and only the lookup rows for those keys are
    replicated for every salt.

    Remaining skew is left to adaptive query execution (AQE). AQE splits a partition only if both
    sides were shuffled for this join, which is not the case for a table just deduplicated on the
    key. Adding the key hash to the join condition forces a dedicated shuffle and provides a cheap
    sort prefix.
    """
    left_hash = right_hash = key_hash = _key_hash(keys)
    hot_key_predicate = spread and spread.is_hot(keys, table)
    if hot_key_predicate:
        num_salts = (
            f"if({hot_key_predicate}, {min(8 * _shuffle_partitions(df), MAX_SALTS)}, 1)"
        )
        left_hash = f"{key_hash} ^ pmod(xxhash64({spread.row_id}), {num_salts})"
        right_hash = f"{key_hash} ^ _salt"
        table = table.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt")

    right_keys = {key: f"_their_{key}" for key in keys}
    left = df.selectExpr("*", f"{left_hash} AS _hash")
    right = table.selectExpr(
        f"* EXCEPT ({', '.join(keys)})",
        f"{right_hash} AS _their_hash",
        *(f"{key} AS {alias}" for key, alias in right_keys.items()),
    )
    equality_op = "<=>" if nulls_match else "="
    join_conditions = [
        "_hash = _their_hash",
        *(f"{key} {equality_op} {right_keys[key]}" for key in keys),
    ]
    joined = left.join(right, expr(" AND ".join(join_conditions)), how)
    return joined.drop("_hash", "_their_hash", "_salt", *right_keys.values())


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_id: str,
    children_per_salt: int = CHILDREN_PER_SALT,
) -> DataFrame:
    """Left join ``parents``, unique on ``key``, to ``children``, handling skew on the child side.

    AQE cannot split the right side of a left join. So unless ``children`` can be broadcast, a
    Spark job first finds the maximum child count per key. If that is too large for one task,
    children are salted by ``child_id`` and each parent is replicated once per distinct salt among
    its children.
    """
    children = children.filter(f"{key} IS NOT NULL")
    max_children = 0
    if not fits_broadcast(children, _DECOMPRESSION_FACTOR):
        max_children = children.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if max_children <= children_per_salt:
        return parents.join(children, key, "left")
    num_salts = min(math.ceil(max_children / children_per_salt), MAX_SALTS)
    salted_children = children.selectExpr(
        "*", f"pmod(xxhash64({child_id}), {num_salts}) AS _salt"
    )
    replicated_parents = parents.join(
        salted_children.select(key, "_salt").distinct(), key, "left"
    )
    return replicated_parents.join(salted_children, [key, "_salt"], "left").drop(
        "_salt"
    )
