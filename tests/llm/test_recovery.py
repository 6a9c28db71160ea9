"""Test that operators that shuffle return the same rows after repeated loss of shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from freightloom.llm import language, near_duplicates, perplexity, repeats
from freightloom.llm.kneser_ney import TrigramModel
from freightloom.llm.token_store import TokenStore
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
)

OPERATORS = {
    "near duplicates": lambda docs, _: near_duplicates.find_components(docs),
    "repeats": lambda docs, _: repeats.remove_duplicate_spans(docs, passes=2).drop(
        "spans"
    ),
    "token store": lambda docs, path: TokenStore.write(docs, path).documents(),
    "perplexity": lambda docs, path: perplexity.score(
        docs, TrigramModel.train(docs, path), 2
    ),
    "language": lambda docs, _: docs.select(
        "doc_id", language.predict_language("text", language.train(docs))["lang_pred"]
    ),
}


def simulate_shuffle_loss(spark):
    """Notify the DAG scheduler that the worker holding all shuffle files was removed."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    context.dagScheduler().workerRemoved("worker", host, "made up for the test")


@contextmanager
def repeated_losses(spark):
    """Simulate shuffle loss at increasing intervals so that even the longest stage can finish."""
    stop_event = Event()

    def inject_failures():
        interval_seconds = 0.1
        while not stop_event.wait(interval_seconds):
            simulate_shuffle_loss(spark)
            interval_seconds *= 1.2

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def test_lost_shuffle_output_is_recomputed(spark):
    run_count = spark.sparkContext.accumulator(0)
    shuffled = spark.sparkContext.parallelize([1], 1).keyBy(run_count.add).groupByKey()
    assert (shuffled.count(), shuffled.count(), run_count.value) == (1, 1, 1)
    simulate_shuffle_loss(spark)
    assert (shuffled.count(), run_count.value) == (1, 2)


@pytest.mark.parametrize("name", OPERATORS)
def test_shuffle_loss_does_not_affect_results(spark, tmp_path, name):
    languages = list(SYLLABLES)
    rows = [
        (n, generate_text(n, 200, languages[n % 4]), languages[n % 4])
        for n in range(60)
    ]
    rows += [
        (100 + n, replace_random_words(text, n % 2 / 100, seed=n), lang)
        for n, text, lang in rows[:20]
    ]
    docs = documents(
        spark, rows + [(*row, None) for row in EDGE_CASE_ROWS], "doc_id text lang"
    )
    docs.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))

    expected = OPERATORS[name](docs, str(tmp_path / "first")).collect()
    with repeated_losses(spark):
        actual = OPERATORS[name](docs, str(tmp_path / "second")).collect()
    assert_same_rows(actual, expected)
