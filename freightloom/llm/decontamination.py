"""Detect benchmark contamination in training documents using a broadcast index of hashed n-grams.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

import math
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from freightloom.llm.runtime import settle, apply_text_udf, encode_utf8
from freightloom.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    build_normalization_table,
    iter_ngram_hashes,
)
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import work_folder

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20
_NORMALIZATION_TABLE = build_normalization_table(
    ASCII_NON_ALPHANUMERIC, lower_case=True
)
_MATCH_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
# Broadcast overhead per window, excluding its phrase and item id.
_ENTRY_BYTES = 20


class BenchmarkIndex:
    """Benchmark windows sorted by hash, with their phrases to rule out hash collisions."""

    def __init__(self, windows: pa.Table):
        sorted_windows = windows.sort_by("hash")
        self.hashes = sorted_windows["hash"].to_numpy()
        self.lengths = set(sorted_windows["length"].unique().to_pylist())
        self.phrases = sorted_windows["phrase"].combine_chunks()
        self.item_ids = sorted_windows["item_id"].combine_chunks()

    @cached_property
    def _slots(self) -> np.ndarray:
        """Sparse prefilter on the low hash bits that rejects most misses in a single lookup."""
        slots = np.zeros(16 << len(self.hashes).bit_length(), bool)
        slots[self.hashes & (len(slots) - 1)] = True
        return slots

    def search(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Return the word count, matched word indices and matching item ids for each text."""
        words = Words(texts, _NORMALIZATION_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        matches: list[dict[bytes, set]] = [{} for _ in texts]
        for length, hashes in iter_ngram_hashes(
            words.hashes(), max(self.lengths, default=1)
        ):
            if length not in self.lengths:
                continue
            starts, lows, highs = self._probe(hashes.view(np.int64))
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            candidates = np.column_stack([text_indices, starts, lows, highs])
            within_text = starts + length <= words.bounds[text_indices + 1]
            for text_idx, start, low, high in candidates[within_text].tolist():
                phrase = words.phrase(start, length)
                if phrase not in matches[text_idx]:
                    matches[text_idx][phrase] = self._items_with(
                        phrase, slice(low, high)
                    )
                if matches[text_idx][phrase]:
                    is_hit[start : start + length] = True
        return [
            (
                len(hit_mask),
                np.flatnonzero(hit_mask).tolist(),
                sorted(set().union(*items_by_phrase.values()) - {None}),
            )
            for hit_mask, items_by_phrase in zip(
                np.split(is_hit, words.bounds[1:-1]), matches
            )
        ]

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of hashes found in the index and their ranges of index entries."""
        candidates = np.flatnonzero(self._slots[hashes & (len(self._slots) - 1)])
        lows = np.searchsorted(self.hashes, hashes[candidates], "left")
        highs = np.searchsorted(self.hashes, hashes[candidates], "right")
        is_match = lows < highs
        return candidates[is_match], lows[is_match], highs[is_match]

    def _items_with(self, phrase: bytes, entries: slice) -> set:
        candidates = zip(
            self.phrases[entries].to_pylist(), self.item_ids[entries].to_pylist()
        )
        return {
            item_id for entry_phrase, item_id in candidates if entry_phrase == phrase
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Search each row's full text for windows from a benchmark (``item_id``, ``text``).

    A window is an n-gram of ``window_words`` words from an item, or the whole item if shorter. Each
    row is returned as the struct ``doc``, along with ``n_words``, ``hit_words`` (indices of words
    in matching windows) and ``item_ids`` (those windows' sorted, distinct item ids, as strings).

    If the windows fit in ``broadcast_bytes``, this takes one scan and no shuffle. Otherwise they
    are searched in chunks of that size, with the same result. Null texts have no words. Items with
    a null id still match but are omitted from ``item_ids``. Rows are evaluated independently,
    regardless of ``doc_id``.
    """
    nested_df = docs.select(struct("*").alias("doc"))
    with work_folder(docs.sparkSession) as work_dir:
        windows = settle(_extract_windows(benchmark, window_words), work_dir)
        entry_bytes = f"length(phrase) + coalesce(length(item_id), 0) + {_ENTRY_BYTES}"
        total_bytes = windows.selectExpr(f"sum({entry_bytes})").first()[0] or 0
        num_chunks = math.ceil(total_bytes / broadcast_bytes)
        if num_chunks <= 1:
            return nested_df.select("doc", _match_windows(windows)).select(
                "doc", "finding.*"
            )
        chunks = (
            windows.filter(f"pmod(xxhash64(hash, item_id), {num_chunks}) = {i}")
            for i in range(num_chunks)
        )
        keyed_df = nested_df.withColumn(
            "text_key", unhex(sha2(encode_utf8("doc.text"), 256))
        )
        chunk_matches = [
            settle(keyed_df.select("text_key", _match_windows(chunk)), work_dir)
            for chunk in chunks
        ]
        matches_df = settle(_merge_matches(reduce(DataFrame.union, chunk_matches)))
        salting = SaltingStrategy(chunk_matches[0], "doc.doc_id")
        return lookup_join(keyed_df, matches_df, ["text_key"], spread=salting).drop(
            "text_key"
        )


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def list_windows(texts: list[bytes]) -> list[list[tuple]]:
        words = Words(texts, _NORMALIZATION_TABLE)
        hashes_by_length = dict(iter_ngram_hashes(words.hashes(), window_words))
        windows_per_text = []
        for offset, num_words in zip(words.bounds.tolist(), words.counts.tolist()):
            length = max(1, min(num_words, window_words))
            signed_hashes = hashes_by_length[length].view(np.int64)
            starts = range(offset, offset + num_words - length + 1)
            windows_per_text.append(
                [
                    (signed_hashes[start], length, words.phrase(start, length))
                    for start in starts
                ]
            )
        return windows_per_text

    return_type = "array<struct<hash: long, length: int, phrase: binary>>"
    windows = inline(apply_text_udf("text", list_windows, return_type))
    return benchmark.select(col("item_id").cast("string"), windows).distinct()


def _match_windows(windows: DataFrame) -> Column:
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(windows.toArrow())
    )
    return apply_text_udf(
        "doc.text", lambda texts: broadcast_index.value.search(texts), _MATCH_SCHEMA
    ).alias("finding")


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Merge per-chunk matches into one row per text, given at most one distinct result per chunk."""
    union_exprs = [
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    deduplicated_df = matches_df.select("text_key", "finding.*").distinct()
    return deduplicated_df.groupBy("text_key", "n_words").agg(*union_exprs)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    matches_df = find_contamination(docs, benchmark, **options)
    return matches_df.filter("size(hit_words) = 0").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove spans of matched words from ``text``, keeping all rows. Clean texts are unchanged."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hit_words.to_pylist())
        return pa.array(
            [text and _remove_words(text, hits) for text, hits in pairs], pa.binary()
        )

    matches_df = find_contamination(docs, benchmark, **options)
    cleaned_text = remove_spans(
        when(size("hit_words") > 0, encode_utf8("doc.text")), "hit_words"
    )
    text = coalesce(cleaned_text.cast("string"), col("doc.text"))
    return matches_df.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _remove_words(text: bytes, word_indices: list[int]) -> bytes:
    words = Words([text], _NORMALIZATION_TABLE)
    hits = np.array(word_indices)
    spans = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    clean_starts = [0, *(words.ends[span[-1]] - 1 for span in spans)]
    clean_ends = [*(words.starts[span[0]] - 1 for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(clean_starts, clean_ends))
