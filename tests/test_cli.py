from datetime import date

import pytest

from freightloom import cli
from freightloom.sources.store import Store
from tests.comparison import assert_same_tables
from tests.rows import values, write_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_derived_from_job_parameters():
    parse = cli.build_parser().parse_args
    dashboard_args = parse(
        "dashboard_refresh --input-dir in --countries --years 2024 2025".split()
    )
    assert (
        dashboard_args.countries,
        dashboard_args.years,
        dashboard_args.statuses,
    ) == (None, [2024, 2025], ("delivered",))
    refresh_args = parse(
        "incremental_fact_refresh --input-dir in --as-of 2026-02-01 --days 7".split()
    )
    assert (refresh_args.as_of, refresh_args.days, refresh_args.output_dir) == (
        date(2026, 2, 1),
        7,
        None,
    )
    assert (
        parse("validate_source_tables --input-dir in --strict".split()).strict is True
    )


def test_help_lists_commands():
    assert "follow_kpis" in cli.build_parser().format_help()


def test_result_is_printed_or_saved_as_parquet(spark, run, small_dir, tmp_path, capsys):
    measure_args = (
        "measure",
        "--input-dir",
        small_dir,
        "--measures",
        "fact_rows",
        "--by",
        "calendar_year",
    )
    run(*measure_args, "--years", 2024)
    assert "|2024" in capsys.readouterr().out
    run(*measure_args, "--save", tmp_path / "answer")
    assert values(spark.read.parquet(f"{tmp_path}/answer"), "calendar_year") == [
        (2023,),
        (2024,),
        (2025,),
    ]


def test_back_up_restore_and_read(run, small_dir, tmp_path, capsys):
    run("back_up", "--input-dir", small_dir, "--output-dir", tmp_path)
    run("restore", "--output-dir", tmp_path, "--table", "raw_suppliers")
    capsys.readouterr()
    run("read_table", "--output-dir", tmp_path, "--table", "raw_suppliers")
    assert "SUP-" in capsys.readouterr().out


def test_compaction_merges_streaming_appends(
    spark, run, awkward_tables, tmp_path, capsys
):
    changes = awkward_tables["order_changes"]
    output_dir = tmp_path / "out"
    for batch_id, records in enumerate((changes[:200], changes[200:])):
        write_table(
            tmp_path / f"landing/order_changes/{batch_id}.parquet",
            "order_changes",
            records,
        )
        run(
            "follow_hourly_activity",
            "--landing-dir",
            tmp_path / "landing",
            "--output-dir",
            output_dir,
        )
    before = Store(spark, output_dir)
    run("compact_table", "--output-dir", output_dir, "--table", "late_changes")
    after = Store(spark, output_dir)
    assert [len(store.tables["late_changes"].folders) for store in (before, after)] == [
        2,
        1,
    ]
    assert_same_tables(after["late_changes"], before["late_changes"])
    run("unused_folders", "--output-dir", output_dir)
    assert capsys.readouterr().out.count("late_changes/write_id") == 2
