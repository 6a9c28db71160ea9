"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to length ``MAX_NGRAM_LENGTH``, shared by two texts and
is normalized so that self-similarity is 1. The Nystroem approximation restricts the regression to
a small set of landmark texts. Based on Ionescu, Popescu and Cahill, "String kernels for native
language identification" (2016).

Long texts contain n-grams from every language, and binary presence features ignore frequency.
Each text is therefore split into passages that cover it fully and are scored independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from freightloom.llm.arrays import GOLDEN_GAMMA, run_starts
from freightloom.llm.runtime import TextGroups, map_texts, settle, apply_text_udf
from freightloom.sources.scratch import work_folder

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PASSAGE_CHARS = 4096
_GROUP_BYTES = 1 << 16
_FITTING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Linear model over the landmark n-grams in ``grams``, with one ``weights`` column per language.

    The kernel is an inner product, so the regression coefficients are folded into the weights. One
    multiplication is equivalent to evaluating the kernel per landmark and applying the regression.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        return [self._judge(text) for text in texts]

    def _judge(self, text: bytes) -> tuple[str, float]:
        scores = np.zeros(len(self.languages))
        for ngrams, passage_weight in iter_passages(text):
            # The kernel's passage-length factor cancels out when the scores are normalized.
            ngram_weights = self.weights.take(
                _find_ngram_indices(ngrams, self.grams), axis=0
            )
            passage_scores = np.maximum(
                np.ones(len(ngram_weights)) @ ngram_weights, 1e-12
            )
            scores += passage_weight * passage_scores / passage_scores.sum()
        if not scores.any():
            return UNDETERMINED, 0.0
        return self.languages[scores.argmax()], round(float(scores.max()), 4)


def iter_passages(text: bytes) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each lowercased passage's n-gram hashes and its fraction of the text's letters.

    Passages are evenly sized and overlap just enough to preserve n-grams that span a boundary.
    Passages without letters are skipped.
    """
    padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    chars = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(chars.view("<U1"))
    total_letters = np.count_nonzero(is_letter)
    n_passages = math.ceil(len(chars) / PASSAGE_CHARS)
    for start, end in pairwise(
        len(chars) * i // n_passages for i in range(n_passages + 1)
    ):
        if n_letters := np.count_nonzero(is_letter[start:end]):
            yield _hash_ngrams(
                chars[start : end + MAX_NGRAM_LENGTH - 1]
            ), n_letters / total_letters


def _hash_ngrams(chars: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct 64-bit n-gram hashes for an array of code points."""
    codes = chars.astype(np.uint64) + 1
    hashes_by_length = [codes * GOLDEN_GAMMA]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + codes[offset:]) * GOLDEN_GAMMA
        )
    hashes = np.sort(np.concatenate(hashes_by_length))
    return hashes[run_starts(hashes)]


def _find_ngram_indices(ngrams: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``ngrams`` in the sorted ``vocabulary``, skipping unknown n-grams."""
    indices = np.searchsorted(vocabulary, ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]


class _Landmarks:
    """Bitmap index from each n-gram to the landmark passages that contain it."""

    def __init__(self, landmark_ngrams: list[np.ndarray]):
        self.sizes = np.array([len(ngrams) for ngrams in landmark_ngrams], float)
        self.grams = np.unique(np.concatenate(landmark_ngrams))
        self.holders = np.zeros(
            (len(self.grams), math.ceil(len(landmark_ngrams) / 8)), np.uint8
        )
        for i, ngrams in enumerate(landmark_ngrams):
            self.holders[_find_ngram_indices(ngrams, self.grams), i // 8] |= (
                128 >> i % 8
            )

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between a passage's n-grams and each landmark."""
        matches = np.unpackbits(
            self.holders[_find_ngram_indices(ngrams, self.grams)], 1, len(self.sizes)
        )
        return matches.sum(axis=0, dtype=np.uint32) / np.sqrt(len(ngrams) * self.sizes)


def train(
    docs: DataFrame, per_language: int = 1000, landmarks: int = 256, ridge: float = 0.01
) -> LanguageModel:
    """Fit a one-vs-rest regression for each language from the ``text`` and ``lang`` columns.

    Samples up to ``per_language`` distinct texts per language by hash. The ``landmarks`` are split
    evenly across languages, so there must be at least one per language. Rows with a null ``lang``
    or no letters are ignored. If no rows remain, an empty model is returned.

    Training uses every passage of each sampled text, with weights that sum to 1 per text. Each
    landmark is the first passage of a text, so model size is independent of text length.
    """
    labelled = docs.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    lang_counts = (
        labelled.groupBy("lang").agg(approx_count_distinct("text")).take(landmarks + 1)
    )
    if len(lang_counts) > landmarks:
        raise ValueError(f"there are more than {landmarks} languages; raise landmarks")
    if not lang_counts:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    languages = sorted(lang for lang, _ in lang_counts)

    with work_folder(docs.sparkSession) as scratch_dir:
        sample = settle(
            _sample_per_language(labelled, dict(lang_counts), per_language), scratch_dir
        )
        first_passage = apply_text_udf(
            "text", _encode_first_passages, "binary", _GROUP_BYTES
        )
        landmark_rows = (
            sample.orderBy("place", "lang")
            .limit(landmarks)
            .select(first_passage)
            .collect()
        )
        landmark_ngrams = [np.frombuffer(row[0], np.uint64) for row in landmark_rows]
        basis = _Landmarks(landmark_ngrams)
        gram_matrix, moments = _build_normal_equations(sample, basis, languages)

    eigenvalues, eigenvectors = np.linalg.eigh(
        [basis.kernel(ngrams) for ngrams in landmark_ngrams]
    )
    is_positive = eigenvalues > 1e-9
    whitening = eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
    regularized = whitening.T @ gram_matrix @ whitening + ridge * np.eye(
        is_positive.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularized, whitening.T @ moments)
    weights = np.zeros((len(basis.grams), len(languages)))
    for ngrams, landmark_coefs in zip(landmark_ngrams, coefficients):
        weights[_find_ngram_indices(ngrams, basis.grams)] += landmark_coefs / math.sqrt(
            len(ngrams)
        )
    return LanguageModel(languages, basis.grams, weights)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample the lowest-hash texts per language, shuffling only about twice the sample size."""
    hash_range = 1 << 40
    cutoffs = [
        math.ceil(hash_range * min(1, 2 * per_language / count))
        for count in lang_counts.values()
    ]
    cutoff = map_from_arrays(lit(list(lang_counts)), lit(cutoffs))[col("lang")]
    hashed = labelled.withColumn("draw", pmod(xxhash64("text"), lit(hash_range)))
    candidates = hashed.filter(col("draw") < cutoff).distinct()
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY draw, text) AS place"
    return candidates.selectExpr("*", rank_expr).filter(f"place <= {per_language}")


def _encode_first_passages(texts: list[bytes]) -> list[bytes]:
    # Java and Python may use different Unicode versions and disagree on what counts as a letter.
    fallback = _hash_ngrams(np.array([ord(" ")])), 0
    return [next(iter_passages(text), fallback)[0].tobytes() for text in texts]


def _build_normal_equations(
    sample: DataFrame, basis: _Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Compute K^T W K and K^T W Y for the passage-landmark kernel K, weights W and labels Y."""
    n_landmarks = len(basis.sizes)

    def aggregate_partition(batches: TextGroups) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch, texts in batches:
            labels = [
                [lang == target for target in languages]
                for lang in batch["lang"].to_pylist()
            ]
            weighted_rows = [
                np.append(basis.kernel(ngrams), label) * math.sqrt(passage_weight)
                for text, label in zip(texts, labels)
                for ngrams, passage_weight in iter_passages(text)
            ]
            augmented = np.reshape(weighted_rows, (-1, sums.shape[1]))
            sums += augmented[:, :n_landmarks].T @ augmented
        yield pa.record_batch({"sums": [sums.tobytes()]})

    repartitioned = sample.select("lang", "text").repartition(_FITTING_TASKS)
    partials = map_texts(
        repartitioned, aggregate_partition, "sums binary", _GROUP_BYTES
    ).collect()
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partials).reshape(n_landmarks, -1),
        [n_landmarks],
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column with ``lang_pred`` and ``score`` for the full text.

    The score is the predicted language's fraction of all positive regression outputs. It is
    averaged over passages, weighted by letter count, so it does not decrease with text length.
    Returns ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    return apply_text_udf(
        text,
        lambda texts: broadcast_model.value.predict(texts),
        return_type,
        _GROUP_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose top language score is at least ``min_score``, unmodified.

    An empty model cannot score texts, so it only filters out those with no letters.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(predict_language("text", model)["score"] >= min_score)
