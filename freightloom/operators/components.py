"""Connected components using hooking and contraction with a pseudo-random vertex order."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import materialize

# Paths of decreasing hashes are short, so a few pointer jumps almost always reach the root.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of the undirected edges ``(a, b)`` to its component's ``leader``.

    In each iteration, every vertex points to the lowest-hash vertex among itself and its
    neighbours, follows the pointers for a few hops, and is contracted into the vertex it reaches.
    Each iteration is expected to remove a constant fraction of the vertices, so even a long path
    takes O(log n) iterations. Neighbours are only aggregated, never collected into lists.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    while not mappings or not edges.isEmpty():
        representatives = _select_representatives(edges)
        a_mapped = _map_to_representatives(
            edges, "a", representatives, SaltingStrategy(edges, "b")
        )
        contracted = _map_to_representatives(
            a_mapped, "b", representatives, SaltingStrategy(edges, "a")
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        mappings.append(representatives)

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _map_to_representatives(
            mapping, "leader", components, SaltingStrategy(mapping, "vertex")
        )
    return components


def _select_representatives(edges: DataFrame) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex",
        "if(xxhash64(a) < xxhash64(b), a, b) AS offer",
    )
    min_by_hash = named(leader="min_by(offer, xxhash64(offer))")
    representatives = parents = materialize(
        candidates.groupBy("vertex").agg(*min_by_hash)
    )
    salting = SaltingStrategy(parents, "vertex")
    for _ in range(_POINTER_JUMPS):
        representatives = _map_to_representatives(
            representatives, "leader", parents, salting
        )
    return materialize(representatives)


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame, salting: SaltingStrategy
) -> DataFrame:
    """Replace each vertex in ``column`` with its representative, if it has one."""
    mapping = representatives.selectExpr(f"vertex AS {column}", "leader AS _moved")
    joined = lookup_join(df, mapping, [column], spread=salting)
    return with_columns(joined, **{column: f"coalesce(_moved, {column})"}).drop(
        "_moved"
    )
