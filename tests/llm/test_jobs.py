"""Test job outputs against hand-computed results. All addresses and numbers are synthetic."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from freightloom import catalog, cli
from freightloom.llm import jobs
from freightloom.sources.tables import SchemaMismatch
from tests.llm.corpus import create_df
from tests.rows import values

PASSAGE = "one two three four five six seven eight nine ten eleven"
PII_TEXT = "jo@example.org 10.0.0.1, SSN 000-12-3456"


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_df(
            spark, [(1, PASSAGE), (2, f"é {PASSAGE}!"), (3, PII_TEXT), (4, None)]
        ),
        "benchmark": create_df(
            spark, [(9, PASSAGE[4:]), (10, "Two, three")], "item_id text"
        ),
        "pages": create_df(
            spark,
            [(1, "u", "<nav>x</nav><p>😀 b"), (2, None, None)],
            "page_id url html",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_store_token_ids_reports_checksums(spark, folder, plain_ids):
    stored = values(jobs.store_token_ids(spark, folder))
    assert stored[0] == (1, 0, 12, crc32(np.array(plain_ids(PASSAGE) + [2], "<u4")))
    assert stored[3] == (4, sum(row[2] for row in stored[:3]), 1, crc32(b"\2\0\0\0"))


def test_pack_sequences_reports_checksums(spark, folder, plain_ids):
    ids = np.array(plain_ids(PASSAGE) + [1], "<u4")
    chunks_df = (
        jobs.pack_sequences(spark, folder).filter("doc_id = 1").drop("sequence_id")
    )
    assert values(chunks_df) == [
        (1, 0, 8, crc32(ids[:8]), 12, 0, 3),
        (1, 8, 4, crc32(ids[8:]), 12, 0, 2),
    ]


def test_remove_repeated_passages_counts_removed_bytes(spark, folder):
    assert values(jobs.remove_repeated_passages(spark, folder)) == [
        (1, 55, 0, 0, digest(PASSAGE)),
        (2, 59, 55, 1, digest("é !")),
        (3, 40, 0, 0, digest(PII_TEXT)),
        (4, 0, 0, 0, digest("")),
    ]


def test_find_personal_data_reports_pii_by_type(spark, folder):
    base_spans = "email:0:14,ip:15:23"
    assert values(jobs.find_personal_data(spark, folder))[2:] == [
        (3, 1, 1, 0, 0, digest(base_spans), f"{base_spans},account:29:40"),
        (4, 0, 0, 0, 0, digest(""), ""),
    ]


def test_benchmark_item_ids_are_sorted_as_strings(spark, folder):
    assert values(jobs.find_benchmark_overlap(spark, folder))[::3] == [
        (1, 11, 10, 2, digest("10,9"), True),
        (4, 0, 0, 0, digest(""), False),
    ]


def test_extract_articles_runs_from_cli(spark, folder, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    arguments = ["extract_articles", "--input-dir", folder, "--save", f"{tmp_path}/out"]
    cli.main(arguments, catalog.get_public_functions(jobs.__name__))
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "u", "😀 b", 3),
        (2, None, "", 0),
    ]


def test_missing_text_column_raises_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(SchemaMismatch, match="documents lacks text"):
        jobs.sketch_documents(spark, str(tmp_path))
