"""Loading CSV files. Their lines, the broken ones included, are made up for the tests."""

import gzip
from collections import defaultdict

import pytest

from freightloom.plans.build import build_from_exports
from freightloom.schemas import RAW_TABLES
from freightloom.sources import exports
from freightloom.sources.backups import backup_name
from freightloom.sources.store import Store
from freightloom.statements import build_statement
from freightloom.streaming.exports import ExportIngestStream
from freightloom.warehouse.tables import Warehouse
from tests.comparison import assert_matches_sql, assert_same_tables
from tests.rows import values, write_inputs

HEADER = "incident_id,order_id,incident_date,financial_loss_amount,impact_level,root_cause_category"


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "from the site"
    folder.mkdir()
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def awkward_files(awkward_tables):
    """Group the edge-case lines by file, with ``load_seq`` matching a load in file name order."""
    lines = [
        line
        for line in awkward_tables["export_lines"]
        if line["file_name"].endswith(".csv")
    ]
    lines_by_file = defaultdict(list)
    for load_seq, line in enumerate(
        sorted(lines, key=lambda x: (x["file_name"], x["line_no"])), start=1
    ):
        lines_by_file[line["file_name"]].append(line | {"load_seq": load_seq})
    return lines_by_file


def write_export_files(folder, lines_by_file):
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_text(
            "".join(f"{line['line_text'] or ''}\n" for line in lines), "utf-8"
        )


def test_every_line_is_loaded_skipped_or_quarantined_with_a_reason(landing, store):
    lines = [
        HEADER,
        'I1,,TBD,1.5,"", a ',
        "",
        "I2,O2",
        "I3,O3,,1,,,",
        'I4,"O4,,1,,',
        "I5,O5,,lots,,",
    ]
    (landing / "delivery_incidents 1+.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    (landing / "notes.csv").write_text("title\nhello\n")
    exports.load_exports(store, landing)

    assert values(store["raw_incidents"]) == [
        (2, "delivery_incidents 1+.csv", 2, "I1", None, "TBD", 1.5, "", " a ")
    ]
    assert values(
        store[exports.QUARANTINE_TABLE], "load_seq", "line_no", "line_text", "reason"
    ) == [
        (4, 4, lines[3], "too few fields"),
        (5, 5, lines[4], "too many fields"),
        (6, 6, lines[5], "stray or unclosed quote"),
        (7, 7, lines[6], "financial_loss_amount is no decimal"),
        (9, 2, "hello", "unknown source table"),
    ]
    assert values(exports.read_file_stats(store)) == [
        ("", "notes.csv", 1, 0, 1, 0, 0),
        ("delivery_incidents", "delivery_incidents 1+.csv", 2, 1, 4, 1, 1),
    ]


def test_line_numbers_are_preserved_across_splits_part_files_and_compression(
    landing, store, settings
):
    def make_csv(first_id, last_id):
        return "".join(
            f"{incident_id},O,,,,\n" for incident_id in range(first_id, last_id + 1)
        )

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (landing / "delivery_incidents_a.csv").write_text(make_csv(1, 500))
    (landing / "delivery_incidents_b.csv").mkdir()
    (landing / "delivery_incidents_b.csv/part-0").write_text(make_csv(1, 9))
    (landing / "delivery_incidents_b.csv/part-1").write_text(make_csv(10, 500))
    (landing / "delivery_incidents_c.csv.gz").write_bytes(
        gzip.compress(make_csv(1, 500).encode())
    )
    exports.load_exports(store, landing)

    expected = [
        (500 * file_index + line_no, line_no, line_no)
        for file_index in range(3)
        for line_no in range(2, 501)
    ]
    assert (
        values(store["raw_incidents"], "load_seq", "line_no", "int(incident_id)")
        == expected
    )


def test_incremental_load_appends_only_new_files(landing, store):
    for day in ("tuesday", "monday", "monday"):
        (landing / day).mkdir(exist_ok=True)
        (landing / day / "delivery_incidents.csv").write_text(f"{HEADER}\n{day},,,,,\n")
        exports.load_exports(store, landing)
    assert values(store["raw_incidents"], "load_seq", "incident_id") == [
        (2, "tuesday"),
        (4, "monday"),
    ]
    assert store.release == 2


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize("arrival", [(0, 1, 2), (2, 1, 0)])
def test_part_files_arriving_separately_are_ingested_exactly_once(
    landing, store, streamed, arrival
):
    parts = [f"{HEADER}\nI1,,,,,\n", "I2,,,,,\nbroken\n", "I3,,,,,\nI4,,,,,\n"]
    (landing / "delivery_incidents.csv").mkdir()
    for part_index in arrival:
        (landing / f"delivery_incidents.csv/part-{part_index}").write_text(
            parts[part_index]
        )
        if streamed:
            ExportIngestStream(store).drain(landing)
        else:
            exports.load_exports(store, landing)
    exports.load_exports(store, landing)
    assert values(store["raw_incidents"], "incident_id") == [
        ("I1",),
        ("I2",),
        ("I3",),
        ("I4",),
    ]
    assert values(store[exports.QUARANTINE_TABLE], "line_text") == [("broken",)]
    counts = values(
        exports.read_file_stats(store),
        "skipped_lines",
        "accepted_rows",
        "rejected_rows",
    )
    assert counts == [(1, 4, 1)]
    assert values(
        store["raw_incidents"], "count(DISTINCT load_seq)", "count(DISTINCT line_no)"
    ) == [(4, 4)]


def test_builds_star_schema_from_csv_exports(
    spark, tmp_path, landing, store, awkward_files
):
    write_export_files(landing, awkward_files)
    build_from_exports(store, landing)

    input_dir = write_inputs(
        tmp_path / "lines", export_lines=sum(awkward_files.values(), [])
    )
    assert_matches_sql(
        store["raw_orders"], build_statement("exported_orders"), input_dir
    )
    for table in set(RAW_TABLES) - {"raw_orders"}:
        loaded_df = store[backup_name(table)].drop("file_name", "line_no")
        assert_matches_sql(
            loaded_df, build_statement(table.replace("raw_", "exported_")), input_dir
        )
    expected_warehouse = Warehouse({table: store[table] for table in RAW_TABLES})
    assert_same_tables(
        Warehouse.open(spark, store.folder).fact, expected_warehouse.fact
    )


def test_restarted_stream_matches_batch_load(
    spark, tmp_path, landing, store, awkward_files
):
    file_names = sorted(awkward_files)
    for batch in (file_names[:5], [], file_names[5:]):
        write_export_files(landing, {name: awkward_files[name] for name in batch})
        stream = ExportIngestStream(Store(spark, tmp_path / "streamed"))
        stream.drain(landing)
    exports.load_exports(store, landing)
    for table in store:
        assert_same_tables(stream.store[table], store[table])
