"""Tests for invariants of the cleaning stage."""

import pytest

from freightloom.schemas import RAW_TABLES
from freightloom.statements import build_statement
from freightloom.warehouse import cleaning
from freightloom.warehouse.tables import Warehouse
from tests.comparison import assert_matches_sql, assert_same_tables


def test_cleaning_master_tables_and_snapshots_is_idempotent(awkward_inputs):
    warehouse = Warehouse(awkward_inputs)
    assert_same_tables(cleaning.clean_products(warehouse.products), warehouse.products)
    assert_same_tables(
        cleaning.clean_suppliers(warehouse.suppliers), warehouse.suppliers
    )
    assert_same_tables(
        cleaning.clean_inventory(warehouse.inventory, warehouse.products),
        warehouse.inventory,
    )
    assert_same_tables(
        cleaning.clean_incidents(warehouse.incidents), warehouse.incidents
    )


def test_fact_is_independent_of_input_row_order(awkward_inputs):
    shuffled_inputs = {name: awkward_inputs[name].repartition(7) for name in RAW_TABLES}
    assert_same_tables(Warehouse(shuffled_inputs).fact, Warehouse(awkward_inputs).fact)


def test_results_are_the_same_without_ansi_mode(awkward_inputs, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    assert_matches_sql(
        Warehouse(awkward_inputs).fact,
        build_statement("fact_supply_chain"),
        awkward_inputs.folder,
    )


@pytest.mark.parametrize("master", ["raw_products", "raw_suppliers"])
@pytest.mark.parametrize("flaw", ["has a null id", "is empty"])
def test_fact_matches_sql_when_master_is_empty_or_has_null_id(
    inputs_of, awkward_tables, master, flaw
):
    master_records = (
        [] if flaw == "is empty" else [*awkward_tables[master], {"load_seq": -5000}]
    )
    inputs = inputs_of(**awkward_tables | {master: master_records})
    assert_matches_sql(
        Warehouse(inputs).fact, build_statement("fact_supply_chain"), inputs.folder
    )
