"""Shuffle volume of the jobs when automatic broadcast joins are disabled."""

import random
from contextlib import contextmanager
from datetime import date, datetime

import pytest

from freightloom.functions.text import pack_key
from freightloom.kpis import measures
from freightloom.operators import sieve
from freightloom.operators.dedup import keep_first, keep_first_sifted
from freightloom.plans import backfill, build, refresh, release
from freightloom.quality import profiling
from freightloom.quality.jobs import profile_source_columns
from freightloom.sources import layout
from freightloom.sources.layout import MONTH_PARTITION
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables
from freightloom.streaming.arrivals import FactRowStream
from freightloom.warehouse import star, tables
from freightloom.warehouse.changes import MergeOnReadOrders
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.tables import Warehouse
from tests.rows import table, values, write_inputs

ORDERS, NAME_BYTES = 3000, 2000
CHANGE_TIMESTAMPS = {
    "changed_at": datetime(2026, 1, 2),
    "received_at": datetime(2026, 1, 2),
}


def orders(order_numbers, product=None):
    # Carrier names are synthetic random padding that dominates the row size.
    return [
        {
            "order_id": f"O{n}",
            "product_id": product or f"P{n % 2 * n % 40}",
            "supplier_id": "S",
            "order_date": f"2025-{n % 11 + 1:02d}-01",
            "quantity_ordered": 1,
            "carrier_name": random.Random(n).randbytes(NAME_BYTES // 2).hex(),
        }
        for n in order_numbers
    ]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("wide"),
        raw_products=table("product_id unit_price", *((f"P{n}", 2) for n in range(40))),
        raw_suppliers=table("supplier_id", ("S",)),
        raw_orders=orders(range(ORDERS)) + orders([5, ORDERS], product="unknown"),
        raw_inventory=table(
            "product_id snapshot_date stock_on_hand",
            *((f"P{n % 4}", f"2025-{n % 11 + 1:02d}-01", n) for n in range(50)),
        ),
        raw_incidents=table(
            "incident_id order_id", ("I1", "O1"), ("I2", "O1"), ("I3", None)
        ),
        order_changes=[
            record | CHANGE_TIMESTAMPS | {"quantity_ordered": 2}
            for record in orders(range(11))
        ],
        product_changes=[{"product_id": "P0", "unit_price": 3} | CHANGE_TIMESTAMPS],
    )
    return InputTables(spark, input_dir)


@pytest.fixture(scope="module")
def built(spark, inputs):
    store = Store(spark)
    build.WarehouseBuild.of_inputs(store, inputs).run()
    return store


@pytest.fixture
def store(spark, built, request):
    """Return the built warehouse with a separate release log for each test."""
    isolated_store = Store(spark, built.folder, log=f"_{request.node.name}")
    isolated_store.publish(built.tables.values(), **built.notes)
    return isolated_store


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""

    def list_stages_newest_first():
        jvm_sc = spark.sparkContext._jsc.sc()
        java_util = spark._jvm.java.util
        jvm_sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = jvm_sc.statusStore().stageList(
            None, False, False, no_quantiles, java_util.ArrayList()
        )
        return map(stage_list.apply, range(stage_list.size()))

    last_stage_id = next((stage.stageId() for stage in list_stages_newest_first()), -1)
    stages = []
    yield stages
    for stage in list_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        stages.append(stage)


def compute_shuffle_amplification(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages) / (ORDERS * NAME_BYTES)


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_build_shuffles_orders_once_for_cleaning_and_once_for_fact(
    spark, inputs, built
):
    rebuilt_store = Store(spark)
    with stages_run(spark) as stages:
        build.WarehouseBuild.of_inputs(rebuilt_store, inputs).run()
    assert compute_shuffle_amplification(stages) < 2.5
    for name in ("clean_orders", "clean_inventory", FACT_TABLE):
        assert values(rebuilt_store[name]) == values(built[name])


@pytest.mark.parametrize("word_bits", [1, 20], ids=["overfull sieve", "sparse sieve"])
def test_prefiltered_dedup_matches_plain_dedup(spark, monkeypatch, word_bits):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    df = spark.range(1000).selectExpr(
        "id", "if(id % 97 = 0, NULL, string(id % 950)) AS k"
    )
    assert values(keep_first_sifted(df, ["k"], ["id"])) == values(
        keep_first(df, ["k"], ["id"])
    )


def test_backfill_shuffles_orders_in_target_months_once(spark, store):
    with stages_run(spark) as stages:
        rewritten_fact = refresh.rewrite_months(
            store, store, [f"2025-{n:02d}" for n in range(1, 12)]
        )
    assert compute_shuffle_amplification(stages) < 1.5
    assert values(store.read(rewritten_fact)) == values(store[FACT_TABLE])


def test_orphan_revalidation_does_not_shuffle_backup(spark, inputs, store):
    with stages_run(spark) as stages:
        revalidated_df = backfill._revalidate_orphans(store, "raw_orders", inputs)
    assert compute_shuffle_amplification(stages) < 0.5
    assert values(revalidated_df, "order_id", "outcome") == [
        (f"O{ORDERS}", "unknown_product")
    ]


def test_expected_fact_row_count_does_not_shuffle_all_orders(spark, store):
    clean_warehouse = Warehouse(
        {name: store[name] for name in build.STAGES["clean"]}, strict=True
    )
    with stages_run(spark) as stages:
        row_counts = release._expected_row_counts(clean_warehouse)
    assert count_shuffled_rows(stages) < ORDERS
    assert row_counts[FACT_TABLE] == ORDERS + 1


def test_incremental_load_does_not_shuffle_stored_orders(spark, store, inputs_of):
    new_inputs = inputs_of(raw_orders=orders([4, ORDERS + 1], product="P1"))
    with stages_run(spark) as stages:
        build.append_and_rebuild(store, new_inputs)
    assert compute_shuffle_amplification(stages) < 1.5
    assert store["clean_orders"].count() == ORDERS + 1
    assert values(store["clean_orders"].filter("load_run = 1"), "order_id") == [
        (f"O{ORDERS + 1}",)
    ]


def test_table_is_reclustered_at_patch_limit(store):
    store.publish(
        [], **{star.PATCH_COUNTS_KEY: {"clean_orders": star.MAX_PATCHES_PER_LAYOUT - 1}}
    )
    halves = (
        store["clean_orders"].filter(f"load_seq % 2 = {half}") for half in range(2)
    )
    rows = star.patch_layout(store, "clean_orders", *halves).collect()
    keys = [(row[MONTH_PARTITION], row.product_id, row.load_seq) for row in rows]
    assert keys == values(
        store["clean_orders"], MONTH_PARTITION, "product_id", "load_seq"
    )


def test_large_order_batch_is_shuffled_once(spark, inputs, built):
    job = FactRowStream(Store(spark), Warehouse(built))
    job.store.publish(job.prepare(), last_batch=-1)
    with stages_run(spark) as stages:
        for batch_id, predicate in enumerate(("load_seq <= 1000", "load_seq > 990")):
            job.apply_once(inputs["raw_orders"].filter(predicate), batch_id)
    assert compute_shuffle_amplification(stages) < 1.5
    assert values(job.result()) == values(built[FACT_TABLE].drop(MONTH_PARTITION))


def test_price_changes_are_applied_without_shuffling_fact(spark, inputs, store):
    with stages_run(spark) as stages:
        refresh.apply_product_changes(store, inputs["product_changes"])
    assert compute_shuffle_amplification(stages) < 0.5
    assert values(store[FACT_TABLE], "sum(gross_expected_revenue)") == [
        (2.5 * ORDERS + 2,)
    ]


def test_price_changes_are_applied_above_broadcast_limit(inputs, store, monkeypatch):
    monkeypatch.setattr(refresh, "MAX_BROADCAST_PRICES", 0)
    refresh.apply_product_changes(store, inputs["product_changes"])
    assert values(store[FACT_TABLE], "sum(gross_expected_revenue)") == [
        (2.5 * ORDERS + 2,)
    ]


def test_refresh_does_not_shuffle_unchanged_orders(spark, inputs, store):
    with stages_run(spark) as stages:
        refresh.refresh_window(store, inputs["order_changes"], date(2025, 11, 30), 30)
    assert compute_shuffle_amplification(stages) < 0.5
    agg_exprs = "count(*)", "sum(quantity_ordered)"
    assert values(store["clean_orders"], *agg_exprs) == [(ORDERS, ORDERS + 11)]
    assert values(store[FACT_TABLE], *agg_exprs) == [(ORDERS + 1, ORDERS + 2)]


def test_profiling_scales_shuffle_partitions_with_cell_count(
    spark, inputs, many_tasks, monkeypatch
):
    monkeypatch.setattr(profiling, "CELLS_PER_PARTITION", 2000)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with stages_run(spark) as stages:
        profile_df = profile_source_columns(spark, inputs.folder)
        distinct_counts = values(
            profile_df.filter("column_name = 'carrier_name'"), "distinct_values"
        )
    assert distinct_counts == [(ORDERS + 1,)]
    assert (
        min(stage.numTasks() for stage in stages if stage.shuffleReadRecords() > ORDERS)
        > 20
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_order_version_lookup_does_not_shuffle_all_orders(spark, inputs, store):
    store.stored(MergeOnReadOrders.LOADED, store["clean_orders"].drop(MONTH_PARTITION))
    with stages_run(spark) as stages:
        requested_df = inputs["raw_orders"].filter("load_seq % 30 = 0")
        versions = MergeOnReadOrders(store).versions(of=requested_df).collect()
    assert compute_shuffle_amplification(stages) < 0.5
    assert sorted(row.load_seq for row in versions) == list(range(30, ORDERS + 1, 30))


def test_measures_by_product_and_supplier_shuffle_fact_once(spark, built, monkeypatch):
    def collect_measures():
        group_cols = ["product_id", "supplier_id"]
        return values(
            measures.evaluate_measures(Warehouse(built), ["fact_rows"], group_cols)
        )

    with stages_run(spark) as stages:
        actual = collect_measures()
    assert count_shuffled_rows(stages) < 1.5 * ORDERS
    assert actual[:2] == [("P0", "S", ORDERS // 2), ("P1", "S", ORDERS // 40 + 1)]
    monkeypatch.setattr(tables, "MAX_BROADCAST_SUPPLIER_BYTES", 0)
    assert collect_measures() == actual


def test_pack_key_compacts_digests_without_collisions(spark):
    digest = "61616161-6161-6161-6161-61616161616a"
    keys = [
        digest,
        digest.upper(),
        digest.replace("-", ""),
        f"{digest}\n",
        "a" * 15 + "j",
        "",
        " ",
    ]
    df = spark.createDataFrame([(key,) for key in (*keys, None)], "key string")
    packed = dict(df.selectExpr("key", f"hex({pack_key('key')})").collect())
    assert (len(packed[digest]), packed[None]) == (32, None)
    assert len(set(packed.values())) == len(keys) + 1


def test_orders_presorted_by_month_are_cleaned_without_shuffle(
    spark, inputs, inputs_of, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_RUN_ROWS", 100, raising=False)
    sorted_orders = [
        order | {"order_date": f"2025-{n * 3 // ORDERS + 1:02d}-01"}
        for n, order in enumerate(orders(range(ORDERS)))
    ]
    sorted_orders[7]["order_date"], sorted_orders[8]["product_id"] = None, "unknown"
    late_orders = orders([0, 1, 8, *range(ORDERS, ORDERS + 11)])
    raw_tables = {
        **inputs,
        "raw_orders": inputs_of(raw_orders=sorted_orders + late_orders)["raw_orders"],
    }
    job = build.WarehouseBuild(Store(spark), raw_tables, "in turn")
    with stages_run(spark) as stages:
        written_tables = {table.name: table for table in job.write_stage("clean")}
    assert compute_shuffle_amplification(stages) < 0.5
    stored_df = job.store.read(written_tables["clean_orders"])
    assert values(stored_df) == values(
        layout.with_month(Warehouse(raw_tables).orders, "order_date")
    )
    for file in stored_df.inputFiles():
        product_ids = [row.product_id for row in spark.read.parquet(file).collect()]
        assert product_ids == sorted(product_ids)


@pytest.mark.parametrize(
    ("name", "key", "column", "times"),
    [
        ("products", "product_id", "brand_name", 0),
        ("incidents", "incident_id", "impact_level", 1),
    ],
)
def test_build_deduplicates_only_repeated_ids(
    spark, inputs_of, name, key, column, times
):
    records = [
        {key: order["order_id"], column: order["carrier_name"]}
        for order in orders([*range(ORDERS), 5])
    ]
    raw_tables = inputs_of(**{f"raw_{name}": records})
    job = build.WarehouseBuild(Store(spark), raw_tables, name)
    with stages_run(spark) as stages:
        stored_df = job.store.stored(name, job.stage_tables("clean")[f"clean_{name}"])
    assert compute_shuffle_amplification(stages) < times + 0.5
    assert values(stored_df) == values(getattr(Warehouse(raw_tables), name))


def test_star_schema_from_raw_tables_shuffles_orders_once(spark, inputs, built):
    with stages_run(spark) as stages:
        warehouse = star.get_or_create_star(Warehouse(inputs), Store(spark))
    assert compute_shuffle_amplification(stages) < 1.5
    assert values(warehouse.tables[FACT_TABLE]) == values(built[FACT_TABLE])


def test_star_schema_from_raw_tables_shuffles_snapshots_once(spark, inputs_of):
    # Product IDs are synthetic random padding that dominates the row size.
    rng = random.Random(0)
    stock_cols = "stock_on_hand stock_allocated stock_in_transit maximum_capacity_stock"
    snapshots = [
        (rng.randbytes(NAME_BYTES // 2).hex(), "2025-01-01", n, n, n, n)
        for n in range(ORDERS)
    ]
    product_id = snapshots[7][0]
    raw_tables = inputs_of(
        raw_products=table("product_id", (product_id,)),
        raw_suppliers=table("supplier_id", ("S",)),
        raw_orders=orders([0], product_id),
        raw_inventory=table(
            f"product_id snapshot_date {stock_cols}",
            *snapshots,
            (product_id, " 2025-01-01", 1, 1, 1, 1),
        ),
    )
    with stages_run(spark) as stages:
        warehouse = star.get_or_create_star(Warehouse(raw_tables), Store(spark))
    assert compute_shuffle_amplification(stages) < 1.5
    assert values(warehouse.fact, "order_id", "snapshot_stock_on_hand") == [("O0", 7)]
