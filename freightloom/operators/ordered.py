"""Running totals, medians and consecutive runs over ordered groups of any size.

A plain window processes a whole group in one task. These operators split each group into
consecutive blocks, evaluate windows within each block, and use one summary row per block to carry
state across block boundaries. Group keys may be null. ``order_cols`` must always define a total
order, with no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from freightloom.functions.columns import with_columns, named
from freightloom.operators.joins import lookup_join
from freightloom.sources.scratch import materialize

BLOCK_COLUMN = "_block"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: str = ""
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_cols)} {frame})"


def assign_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size and add the block ID.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def running_totals(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **amounts: str,
) -> DataFrame:
    """Compute the running total of each amount, a non-null SQL expression, within each group.

    Each keyword names a column holding the total up to and including the current row.
    ``<name>_of_all`` holds the group total.
    """
    block_key = [*group_cols, BLOCK_COLUMN]
    block_aggs = {}
    carry_exprs = {}
    local_exprs = {}
    total_exprs = {}
    for name, amount in amounts.items():
        block_aggs[name] = f"sum({amount})"
        carry_exprs[f"_earlier_{name}"] = (
            f"sum({name}) {_over_clause(group_cols, [BLOCK_COLUMN], _PRECEDING_FRAME)}"
        )
        carry_exprs[f"_other_{name}"] = (
            f"sum({name}) {_over_clause(group_cols, [BLOCK_COLUMN], _UNBOUNDED_FRAME)} - {name}"
        )
        local_exprs[name] = (
            f"sum({amount}) {_over_clause(block_key, order_cols, _CUMULATIVE_FRAME)}"
        )
        local_exprs[f"{name}_of_all"] = (
            f"sum({amount}) {_over_clause(block_key, order_cols, _UNBOUNDED_FRAME)}"
        )
        total_exprs[name] = f"{name} + coalesce(_earlier_{name}, 0)"
        total_exprs[f"{name}_of_all"] = f"{name}_of_all + coalesce(_other_{name}, 0)"

    block_totals = blocks.groupBy(*block_key).agg(*named(**block_aggs))
    spans_blocks = (
        f"count(*) {_over_clause(group_cols, [BLOCK_COLUMN], _UNBOUNDED_FRAME)} > 1"
    )
    offsets = block_totals.select(
        *block_key, *named(**carry_exprs, _is_cut=spans_blocks)
    ).filter("_is_cut")
    # Only multi-block groups need offsets. Once materialized, these few rows can be broadcast.
    joined = lookup_join(
        with_columns(blocks, **local_exprs),
        materialize(offsets),
        block_key,
        nulls_match=True,
    )
    return with_columns(joined, **total_exprs).drop(
        BLOCK_COLUMN, "_is_cut", *carry_exprs
    )


def pareto(
    df: DataFrame, group_cols: Sequence[str], amount: str, tie_breaker: str
) -> DataFrame:
    """Add ``rank`` by descending amount, the ``cumulative`` amount and ``cumulative_of_all``."""
    order_cols = ["_descending", tie_breaker]
    blocks = assign_range_blocks(
        with_columns(df, _descending=f"-{amount}"), group_cols, order_cols
    )
    ranked = running_totals(blocks, group_cols, order_cols, rank="1", cumulative=amount)
    return ranked.drop("_descending", "rank_of_all")


def group_medians(
    blocks: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``group_size`` and the exact ``median`` of the first ordering column."""
    ranked = running_totals(blocks, group_cols, order_cols, _rank="1")
    middle_rows = ranked.filter("2 * _rank BETWEEN _rank_of_all AND _rank_of_all + 2")
    return middle_rows.groupBy(*group_cols).agg(
        *named(group_size="max(_rank_of_all)", median=f"avg({order_cols[0]})")
    )


def find_consecutive_runs(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_col`` (null-safe).

    ``run_no`` numbers the runs in each group from 1, and ``run_length`` is the run's row count.
    ``run_start`` is the value of the first ordering column in the run's first row, and
    ``next_start`` is the ``run_start`` of the following run.
    """
    block_key = [*group_cols, BLOCK_COLUMN]
    within_block = _over_clause(block_key, order_cols)
    across_blocks = _over_clause(group_cols, [BLOCK_COLUMN])
    flagged = with_columns(
        blocks,
        _opens=f"NOT (struct({value_col}) <=> lag(struct({value_col})) {within_block})",
    )
    segments = (
        with_columns(
            flagged,
            _piece=f"count_if(_opens) {_over_clause(block_key, order_cols, _CUMULATIVE_FRAME)}",
        )
        .groupBy(*block_key, "_piece", value_col)
        .agg(*named(_length="count(*)", _start=f"min({order_cols[0]})"))
    )
    block_summaries = segments.groupBy(*block_key).agg(
        *named(
            _pieces="count(*)",
            _block_start="min(_start)",
            _head=f"min_by(struct({value_col}), _piece)",
            _tail=f"max_by(struct({value_col}), _piece)",
        )
    )
    offsets = with_columns(
        block_summaries,
        _new_runs=f"_pieces - int(_head <=> lag(_tail) {across_blocks})",
    ).selectExpr(
        *block_key,
        f"sum(_new_runs) {across_blocks} - _pieces AS _offset",
        f"lead(_block_start) {across_blocks} AS _next_block_start",
    )
    with_next_start = with_columns(
        segments, _next=f"lead(_start) {_over_clause(block_key, ['_piece'])}"
    )
    return (
        lookup_join(with_next_start, offsets, block_key, nulls_match=True)
        .groupBy(*group_cols, *named(run_no="_offset + _piece"), value_col)
        .agg(
            *named(
                run_length="sum(_length)",
                run_start="min(_start)",
                next_start=f"max_by(coalesce(_next, _next_block_start), {BLOCK_COLUMN})",
            )
        )
    )
