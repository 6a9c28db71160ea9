"""Graph analytics on suppliers linked through shared products.

A product's supplier pairs are never enumerated: all computations aggregate by product instead.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

from pyspark.sql import DataFrame, Observation

from freightloom.functions.columns import with_columns, named
from freightloom.operators.components import connected_components
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import materialize, work_folder

DEFAULT_RISK = 0.5
MAX_ITERATIONS = 500


class _MaterializedLinks:
    """Materialized product-supplier links, joinable on either key. Both may be heavily skewed."""

    def __init__(self, links_df: DataFrame):
        self.rows = links_df
        self._over_suppliers = SaltingStrategy(links_df, "supplier_id")
        self._over_products = SaltingStrategy(links_df, "product_id")

    def with_products(self, products_df: DataFrame) -> DataFrame:
        return lookup_join(
            self.rows, products_df, ["product_id"], "inner", spread=self._over_suppliers
        )

    def with_suppliers(self, suppliers_df: DataFrame) -> DataFrame:
        return lookup_join(
            self.rows,
            suppliers_df,
            ["supplier_id"],
            "inner",
            spread=self._over_products,
        )


def find_supplier_clusters(links_df: DataFrame) -> DataFrame:
    """Return each linked supplier's cluster ID (the cluster's lowest supplier ID) and cluster size.

    Each product is represented by its lowest supplier ID, which leaves a supplier-only graph.
    """
    links_df = materialize(links_df.select("product_id", "supplier_id"))
    products_df = links_df.groupBy("product_id").agg(
        *named(hub="min(supplier_id)", sources="count(*)")
    )
    edges_df = (
        _MaterializedLinks(links_df)
        .with_products(products_df)
        .selectExpr("supplier_id AS a", "hub AS b")
    )
    hub_counts_df = products_df.groupBy(*named(vertex="hub")).agg(
        *named(products="count(*)", sole="count_if(sources = 1)")
    )
    members_df = materialize(
        connected_components(edges_df).join(hub_counts_df, "vertex", "left")
    )
    sizes_df = members_df.groupBy("leader").agg(
        *named(
            cluster_id="min(vertex)",
            cluster_suppliers="count(*)",
            cluster_products="sum(products)",
        )
    )
    return lookup_join(
        members_df, sizes_df, ["leader"], spread=SaltingStrategy(members_df, "vertex")
    ).selectExpr(
        "vertex AS supplier_id",
        "cluster_id",
        "cluster_suppliers",
        "cluster_products",
        "coalesce(sole, 0) AS sole_source_products",
    )


def compute_risk_exposure(
    links_df: DataFrame, contagion: float = 0.5, tolerance: float = 5e-7
) -> DataFrame:
    """Solve ``exposure = (1 - contagion) * own_risk + contagion * level`` for each supplier.

    ``level`` is the unit-weighted mean, over the supplier's products, of the unit-weighted mean
    exposure of each product's suppliers. ``links_df`` must include ``risk_score``.

    The equation is a contraction, so the largest residual bounds every supplier's error. Iteration
    stops when that bound is within ``tolerance``. Chebyshev acceleration roughly halves the number
    of iterations.
    """
    if not 0 <= contagion < 1:
        raise ValueError("contagion must be at least 0 and below 1")
    links_df = materialize(links_df)
    products_df = links_df.groupBy("product_id").agg(*named(product_units="sum(units)"))
    # Single-source products propagate no risk, so they can be excluded from the iterations.
    shared_df = materialize(
        _MaterializedLinks(links_df)
        .with_products(products_df)
        .filter("units < product_units")
        .selectExpr(
            "product_id", "supplier_id", "units", "units / product_units AS share"
        )
    )
    suppliers_df = links_df.groupBy("supplier_id").agg(
        *named(
            all_units="sum(units)",
            own_risk=f"coalesce(max(risk_score) / 100, {DEFAULT_RISK})",
        )
    )
    state_df = materialize(
        with_columns(suppliers_df, guess="own_risk", earlier="own_risk")
    )

    shared_links = _MaterializedLinks(shared_df)
    with ExitStack() as cleanup_stack:
        for momentum in islice(_chebyshev_weights(contagion), MAX_ITERATIONS):
            observation, scratch_dir = Observation(), work_folder(links_df.sparkSession)
            next_state_df = _iterate_exposure(
                state_df, shared_links, contagion, momentum
            )
            observed_df = next_state_df.observe(
                observation, *named(residual="max(abs(exposure - earlier))")
            )
            state_df = materialize(observed_df, scratch_dir.path)
            cleanup_stack.close()
            cleanup_stack.enter_context(scratch_dir)
            if (observation.get["residual"] or 0) * contagion <= tolerance * (
                1 - contagion
            ):
                return materialize(
                    state_df.select("supplier_id", "own_risk", "exposure")
                )
    raise RuntimeError(f"risk exposure has not converged after {MAX_ITERATIONS} sweeps")


def _iterate_exposure(
    state_df: DataFrame,
    shared_links: _MaterializedLinks,
    contagion: float,
    momentum: float,
) -> DataFrame:
    """Run one iteration: compute ``exposure`` from ``guess`` and extrapolate the next estimate."""
    product_exposure_df = (
        shared_links.with_suppliers(state_df.select("supplier_id", "guess"))
        .groupBy("product_id")
        .agg(*named(level="sum(share * guess)"))
    )
    weighted_sums_df = (
        shared_links.with_products(product_exposure_df)
        .groupBy("supplier_id")
        .agg(*named(pull="sum(units * level)", shared_units="sum(units)"))
    )
    level_expr = "guess + coalesce((pull - shared_units * guess) / all_units, 0)"
    updated_df = with_columns(
        state_df.join(weighted_sums_df, "supplier_id", "left"),
        exposure=f"own_risk + {contagion}D * ({level_expr} - own_risk)",
    )
    relaxation_expr = f"guess + {2 / (2 - contagion)}D * (exposure - guess)"
    return with_columns(
        updated_df,
        guess=f"earlier + {momentum}D * ({relaxation_expr} - earlier)",
        earlier="guess",
    ).drop("pull", "shared_units")


def _chebyshev_weights(contagion: float) -> Iterator[float]:
    """Yield semi-iterative weights (Golub and Varga, 1961) for eigenvalues in [0, ``contagion``]."""
    radius_squared = (contagion / (2 - contagion)) ** 2
    yield 1.0
    weight = 1 / (1 - radius_squared / 2)
    while True:
        yield weight
        weight = 1 / (1 - radius_squared * weight / 4)
