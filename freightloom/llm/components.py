"""Connected components: label each linked document with the smallest id in its component."""

import numpy as np
from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.llm.runtime import settle
from freightloom.operators.joins import SaltingStrategy, lookup_join


def find_connected_components(edges_df: DataFrame, work_dir: str) -> DataFrame:
    """Rewrite edges until each id points to the minimum id of its connected component.

    ``edges_df`` must be materialized, with ``doc_id`` > ``other``. Each iteration redirects the
    edge to a document's minimum neighbour to that neighbour's own minimum (pointer jumping), and
    links the document's remaining neighbours to its minimum neighbour instead. Path lengths halve,
    and neighbours are only aggregated, never collected into lists. The minimum id of a component
    has no output row.
    """
    while True:
        parents_df = edges_df.groupBy("doc_id").agg(*named(lowest="min(other)"))
        grandparents_df = parents_df.selectExpr("doc_id AS other", "lowest AS further")
        with_parent_df = lookup_join(edges_df, parents_df, ["doc_id"])
        joined_df = lookup_join(
            with_parent_df,
            grandparents_df,
            ["other"],
            spread=SaltingStrategy(edges_df, "doc_id"),
        )
        rewired_df = joined_df.selectExpr(
            "if(other = lowest, doc_id, other) AS source",
            "if(other = lowest, coalesce(further, other), lowest) AS target",
            "other != lowest OR further IS NOT NULL AS has_moved",
        )
        deduplicated_df = rewired_df.groupBy("source", "target").agg(
            *named(has_moved="max(has_moved)")
        )
        materialized_df = settle(deduplicated_df, work_dir)
        edges_df = materialized_df.selectExpr("source AS doc_id", "target AS other")
        if materialized_df.filter("has_moved").isEmpty():
            return edges_df


def find_local_components(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's component, given a symmetric adjacency matrix.

    Runs a breadth-first search within a single task.
    """
    component_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for root in np.argsort(labels):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            component_labels[frontier], unvisited[frontier] = labels[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_labels
