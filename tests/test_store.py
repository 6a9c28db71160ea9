"""Tests for releases, backups, scratch space and the database source."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from freightloom.sources import backups, layout, scratch
from freightloom.sources.files import Location
from freightloom.sources.store import Store
from freightloom.warehouse.jobs import stage_orders
from tests.comparison import assert_same_tables
from tests.rows import get_file_mtimes, values


def test_written_tables_become_visible_atomically_on_publish(spark, tmp_path):
    writer = Store(spark, tmp_path).save(a=spark.range(1), b=spark.range(1))
    staged_tables = writer.write_all({"a": spark.range(2), "b": spark.range(3)})
    earlier_reader = Store(spark, tmp_path)
    writer.publish(staged_tables.values(), reason="test")
    later_reader = Store(spark, tmp_path)
    assert [earlier_reader[name].count() for name in "ab"] == [1, 1]
    assert [later_reader[name].count() for name in "ab"] == [2, 3]
    assert later_reader.notes == {"reason": "test"}
    superseded_dirs = [
        f"{tmp_path}/{earlier_reader.tables[name].folders[0]}" for name in "ab"
    ]
    assert later_reader.unused_folders() == superseded_dirs


def test_failed_write_publishes_nothing(spark, tmp_path):
    store = Store(spark, tmp_path).save(a=spark.range(1))
    with pytest.raises(PySparkException):
        store.save(
            a=spark.range(5),
            b=spark.range(1).selectExpr("int(raise_error(string(id))) AS n"),
        )
    assert list(Store(spark, tmp_path)) == ["a"]
    assert Store(spark, tmp_path)["a"].count() == 1


def test_stale_writer_cannot_publish(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.save(a=spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save(a=spark.range(2))
    assert Store(spark, tmp_path)["a"].count() == 1


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, tmp_path):
    def make_partitioned_df(version, *date_exprs):
        df = spark.sql(
            f"SELECT explode(array({', '.join(date_exprs)})) AS day, {version} AS version"
        )
        return layout.partition_by_month(df, "day")

    store = Store(spark, tmp_path).save(
        t=make_partitioned_df(
            1, "DATE '2025-01-05'", "DATE '2025-02-05'", "DATE '2025-03-05'", "NULL"
        )
    )
    mtimes_before = get_file_mtimes(tmp_path)
    staged_table = store.write("t", make_partitioned_df(2, "DATE '2025-02-09'"))
    store.publish([store.with_partitions(staged_table, ["2025-02", "2025-03"])])
    assert values(store["t"], layout.MONTH_PARTITION, "version") == [
        (None, 1),
        ("2025-01", 1),
        ("2025-02", 2),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_backup_is_written_only_once(spark, tmp_path, awkward_inputs):
    products_df = awkward_inputs["raw_products"]
    Store(spark, tmp_path).write(
        backups.backup_name("raw_products"), products_df.filter("unit_cost > 50")
    )
    assert backups.backup_tables(
        Store(spark, tmp_path), {"raw_products": products_df}
    ) == ["raw_products"]
    assert (
        backups.backup_tables(
            Store(spark, tmp_path), {"raw_products": products_df.filter("false")}
        )
        == []
    )
    assert_same_tables(
        backups.read_backup(Store(spark, tmp_path), "raw_products"), products_df
    )


def test_restore_is_idempotent(spark, tmp_path, awkward_inputs):
    orders_df = awkward_inputs["raw_orders"]
    store = Store(spark, tmp_path)
    backups.backup_tables(store, {"raw_orders": orders_df})
    store.save(raw_orders=orders_df.filter("order_id IS NULL"))
    for _ in range(2):
        backups.restore_table(store, "raw_orders")
        assert_same_tables(store["raw_orders"], orders_df)


@pytest.mark.parametrize("damage", ["never taken", "lost a file", "lost its folder"])
def test_restore_rejects_unusable_backup(spark, tmp_path, damage):
    store = Store(spark, tmp_path).save(t=spark.range(3))
    if damage != "never taken":
        backups.backup_tables(store, {"t": spark.range(0, 10, 1, 2)})
        file = next(tmp_path.glob("t_backup/*/*.parquet"))
        (file if damage == "lost a file" else file.parent).rename(
            tmp_path / "misplaced"
        )
    with pytest.raises(backups.UnusableBackup):
        backups.restore_table(store, "t")
    assert Store(spark, tmp_path)["t"].count() == 3


def test_intermediate_tables_are_written_to_shared_folder(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert tmp_path in Path(file.removeprefix("file://")).parents


def test_work_folder_cleanup_preserves_other_scratch_data(spark):
    retained_df = scratch.materialize(spark.range(2))
    with scratch.work_folder(spark) as work_dir:
        assert scratch.materialize(spark.range(3), work_dir).count() == 3
    assert not Location(spark, work_dir).exists()
    assert retained_df.count() == 2


def test_cluster_requires_shared_folder():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_clustered_files_are_sorted_disjoint_and_have_bloom_filters(
    spark, tmp_path, many_tasks
):
    df = spark.range(40_000).selectExpr(
        "id",
        "if(id < 15000, 0, xxhash64(id)) AS k",
        "md5(string(id)) AS other",
        "current_date() AS day",
    )
    clustered_df = layout.partition_by_month(
        layout.with_bloom_filter(df, "other"), "day", ["k", "id"]
    )
    Store(spark, tmp_path).stored("t", clustered_df)
    files = [pq.ParquetFile(path) for path in sorted(tmp_path.rglob("*.parquet"))]
    keys = [key for file in files for key in file.read()["k"].to_pylist()]
    assert keys == sorted(keys)
    assert max(file.metadata.num_rows for file in files) < 10_000
    bloom_chunks_sql = f"parquet_metadata('{tmp_path}/**/*.parquet') WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(f"SELECT path_in_schema FROM {bloom_chunks_sql}").fetchall() == [
        ("other",)
    ] * len(files)
