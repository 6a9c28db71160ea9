"""Test language identification on held-out texts and against exact kernel ridge regression."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from freightloom.llm import jobs, language
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    documents,
    generate_text,
)
from tests.rows import values

COLUMNS = "doc_id text lang"


def make_labelled_rows(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


def extract_char_ngrams(text):
    padded = f" {text.lower()} ".replace("\n", " ")
    return {
        padded[start : start + size]
        for start in range(len(padded))
        for size in (1, 2, 3, 4)
    }


def insert_random_names(text):
    """Return the text with a random six-letter name inserted after each sentence."""
    rng = random.Random(0)
    letters = ascii_lowercase + "üöéèçстноракевплиыж"
    return " ".join(
        f"{line} {''.join(rng.choices(letters, k=6))}" for line in text.split("\n")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "en"),
        (None, "123", "xx"),
        (2, generate_text(2, 50), None),
    ]
    rows = (
        make_labelled_rows(range(200), 30)
        + make_labelled_rows([0], 30) * 50
        + invalid_rows
    )
    return language.train(
        documents(spark, rows, COLUMNS), per_language=40, landmarks=32
    )


def test_classifies_held_out_texts_of_any_length_and_case(spark, model):
    rows = make_labelled_rows(range(500, 550), 8) + make_labelled_rows([600], 40_000)
    rows += [
        (doc_id, text.upper(), lang)
        for doc_id, text, lang in make_labelled_rows([601], 30)
    ]
    predictions_df = documents(spark, rows, COLUMNS).withColumn(
        "guess", language.predict_language("text", model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        predictions_df.filter(
            "guess.lang_pred != lang OR guess.score NOT BETWEEN 0.5 AND 1"
        ).count()
        <= 2
    )


def test_long_text_is_not_truncated(model):
    assert (
        model.predict([("7 " * 200_000 + generate_text(1, 50, "ru")).encode()])[0][0]
        == "ru"
    )


def test_varied_5mb_text_scores_like_its_prefix_and_passes_filter(spark, model):
    long_text = insert_random_names(generate_text(700, 900_000))
    assert len(long_text) > 5_000_000
    docs = documents(spark, [(1, long_text[:20_000]), (2, long_text)])
    assert values(language.filter_by_language_score(docs, model), "doc_id") == [
        (1,),
        (2,),
    ]
    (_, prefix_score), full_prediction = model.predict(
        [long_text[:20_000].encode(), long_text.encode()]
    )
    assert full_prediction == ("en", pytest.approx(prefix_score, abs=0.05))


def test_long_text_without_dominant_language_is_filtered_out(spark, model):
    mixed_text = " ".join(text for _, text, _ in make_labelled_rows([701], 20_000))
    assert language.filter_by_language_score(
        documents(spark, [(1, mixed_text)]), model
    ).isEmpty()


def test_ngrams_absent_from_landmarks_do_not_affect_prediction(model):
    text = generate_text(702, 30)
    symbols = "".join(map(chr, range(0x2500, 0x2B00)))
    with_few_symbols, with_all_symbols = model.predict(
        [f"{text} {symbols[:9]}".encode(), f"{text} {symbols}".encode()]
    )
    assert with_few_symbols == with_all_symbols


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def kernel(left, right):
        left, right = (
            [extract_char_ngrams(text) for text in texts] for texts in (left, right)
        )
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
        )

    rows = make_labelled_rows(range(5), 20)
    fitted_model = language.train(documents(spark, rows, COLUMNS), ridge=0.3)
    texts = [row[1] for row in rows]
    mixed_text = f"{generate_text(9, 20, 'de')} {generate_text(9, 9, 'fr')}"
    labels = [
        [lang == candidate for candidate in fitted_model.languages]
        for _, _, lang in rows
    ]
    dual_coefs = np.linalg.solve(kernel(texts, texts) + 0.3 * np.eye(len(rows)), labels)
    scores = (kernel([mixed_text], texts) @ dual_coefs).clip(min=0)
    assert fitted_model.predict([mixed_text.encode()]) == [
        ("de", pytest.approx(scores.max() / scores.sum(), abs=1e-3))
    ]


def test_extracts_one_feature_per_distinct_ngram():
    ngrams = {" abab "[start:][:size] for start in range(6) for size in (1, 2, 3, 4)}
    assert [
        (len(features), weight) for features, weight in language.iter_passages(b"ABab")
    ] == [(len(ngrams), 1)]


def test_passages_cover_all_ngrams():
    text = "".join(map(chr, range(0x4E00, 0x9F00)))
    ngrams, weights = zip(*language.iter_passages(text.encode()))
    assert len(np.unique(np.concatenate(ngrams))) == len(extract_char_ngrams(text))
    assert len(weights) > 1 and sum(weights) == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 !? 😀"),
        (None, generate_text(4, 20)),
        (None, generate_text(4, 20)),
    ]
    docs = documents(spark, rows)
    predictions_df = docs.filter("doc_id > 0").select(
        language.predict_language("text", model).alias("guess")
    )
    assert values(predictions_df, "guess.*") == [("und", 0)] * 3
    empty_model = language.train(documents(spark, [], COLUMNS))
    assert empty_model.predict([b"words"]) == [("und", 0)]
    for classifier in (model, empty_model):
        assert (
            values(language.filter_by_language_score(docs, classifier))
            == [(*rows[3], *CONFLICTING_COLUMN_NAMES)] * 2
        )


def test_train_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more than 3 languages"):
        language.train(
            documents(spark, make_labelled_rows([1], 5), COLUMNS), landmarks=3
        )


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    predictions_df = jobs.identify_languages(spark, medium_dir).filter("held_out")
    joined_df = predictions_df.join(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
    )
    assert values(joined_df, "avg(int(lang = lang_pred))")[0][0] >= 0.98
