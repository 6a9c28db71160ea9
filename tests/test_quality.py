"""Test the data quality jobs' persisted outputs and their handling of empty tables."""

import pytest

from freightloom.quality import jobs, links
from freightloom.quality.validation import ValidationFailed
from freightloom.schemas import RAW_TABLES
from freightloom.sources.store import Store
from freightloom.warehouse.cleaning import deduplicate_by_load_order
from tests.rows import table, values


def test_empty_tables_report_every_rule_and_column(spark, empty_dir):
    rules_df = jobs.validate_source_tables(spark, empty_dir, strict=True)
    assert (
        values(rules_df, "failed_rows", "first_load_seq", "blocking")
        == [(0, None, False)] * 47
    )
    profile = values(
        jobs.profile_source_columns(spark, empty_dir).drop("table_name", "column_name")
    )
    assert len(profile) == 55
    assert set(profile) == {(0, 0, 0, 0, 0, None), (0, 0, 0, None, None, None)}


def test_strict_validation_fails_on_unparseable_date_and_saves_violations(
    spark, tmp_path, inputs_of
):
    incidents = table(
        "incident_id order_id incident_date",
        ("I1", "O1", "2025-01-01"),
        ("I2", " ", "TBD"),
    )
    with pytest.raises(
        ValidationFailed, match="raw_incidents.incident_date is unreadable in 1 rows"
    ):
        jobs.validate_source_tables(
            spark, inputs_of(raw_incidents=incidents).folder, tmp_path, strict=True
        )
    assert values(
        Store(spark, tmp_path)["raw_incidents_violations"],
        "incident_id",
        "column_name",
        "rule_name",
    ) == [
        ("I2", "incident_date", "unreadable"),
        ("I2", "order_id", "missing"),
    ]


def test_quarantine_preserves_deduplicated_rows_and_flags_orphans(
    spark, tmp_path, awkward_inputs
):
    violations = jobs.orphan_quarantine(
        spark, awkward_inputs.folder, tmp_path
    ).collect()
    store = Store(spark, tmp_path)
    for name in RAW_TABLES:
        raw = awkward_inputs[name]
        checked = store[f"{name}_checked"]
        assert values(checked, "load_seq") == values(
            deduplicate_by_load_order(raw, name), "load_seq"
        )
        assert set(values(checked, *raw.columns)) <= set(values(raw))
        quarantined = values(
            checked.filter(f"{links.VALIDATION_STATUS_COLUMN} = 'quarantined'"),
            "load_seq",
        )
        assert set(quarantined) == {
            (row.load_seq,) for row in violations if row.table_name == name
        }
