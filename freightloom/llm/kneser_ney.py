"""An interpolated, modified Kneser-Ney trigram model, estimated by sharded counting.

Based on Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).

Text is split on whitespace, preserving case and punctuation. Words and bigrams are keyed by
64-bit hashes, and the vocabulary is unbounded. Given discounts D, the discounted mass M(h) of a
history h, and the backoff weight γ(h), which is M(h) divided by the history's count:

    p(w | a b) = γ(a b) · (boost(a b w) + p(w | b))     boost = (count - D) / M(a b)
    p(w | b)   = (N(· b w) - D) / N(· b ·) + γ(b) · p(w)
    p(w)       = (N(· w) - D) / N(· ·) + γ() / (V + 1)  for V known words and one unknown

These parameters grow with the training text, so they are stored in the sharded ``entries/`` table.
A bounded table of ``common/`` words is also broadcast. It makes most n-grams smaller to store and
shuffle without changing any probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freightloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    factorize_keys,
    argsort_hashes,
    match_keys,
    mix64,
    run_starts,
    sum_runs,
)
from freightloom.llm.exchange import (
    CompressedLayout,
    RecordLayout,
    Records,
    select,
    estimate_num_shards,
    estimate_num_shards_for_passes,
    count_text_bytes,
)
from freightloom.llm.runtime import (
    TextGroups,
    freeze_imports,
    map_texts,
    releasing_shuffles,
    settle,
    ship_package,
)
from freightloom.llm.words import WHITE_SPACE, Words, build_normalization_table
from freightloom.sources.scratch import work_folder

# Reserved IDs that no word hashes to. The last three mark non-trigram entries.
START, END, UNKNOWN, FACTOR, BACKOFF, BIGRAM = _RESERVED = range(6)
GROUP_BYTES = 1 << 21
# A low estimate of bytes per word, including its space, used to size the shards.
WORD_BYTES = 5
# Trigrams are several times larger than their text, so counting is split across this many scans.
COUNTING_PASSES = 3
# The number of hash slots for common words: a power of two that fits in ``_SLOT_BITS``.
COMMON_PLACES = 1 << 19
_SLOT_BITS = 24
# Words and bigrams are partitioned into sections by a few hash bits. Each pass covers a range of them.
NUM_SECTIONS = 64
# Text is hashed in chunks of this size so that their words fit in the CPU cache.
_HASHED_BYTES = 1 << 18
# Bigrams or words packed per row. Keeps Spark's row count low while batches stay small.
_RECORDS_PER_ROW = 128
_STORED_ZSTD_LEVEL = 6
_SIGN_BIT = np.iinfo(np.int64).min
# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=False)

_COUNTS = RecordLayout(earlier="<i8", previous="<i8", predicted="<i8", count="<i8")
_ENTRY_SCHEMA = "key long, earlier long, value float"
ENTRY_LAYOUT = CompressedLayout(
    RecordLayout(key="<i8", earlier="<i8", value="<f4"), ["earlier"], ["key"]
)
_WORD_STAT_COLUMNS = ("unigram", "backoff", "followed")
_COMMON_WORDS_SCHEMA = ", ".join(
    ["word long", *(f"{name} float" for name in _WORD_STAT_COLUMNS)]
)
# Discounts are estimated from how many n-grams have each of these counts.
_LOW_COUNTS = {"once": 1, "twice": 2, "thrice": 3, "four_times": 4}
_BIGRAM_LAYOUT = RecordLayout(previous="<i8", predicted="<i8", count="<i8")
_BIGRAM_COUNT_COLUMNS = [
    "unended",
    *(f"{kind}_{n}" for kind in ("pairs", "trigrams") for n in _LOW_COUNTS),
]
# Per word w: N(· w), N(· w ·), the number of distinct successors, and how many have count 1 and 2.
_WORD_SUM_FIELDS = ("preceded", "followed", "followers", "once", "twice")
_WORD_LAYOUT = RecordLayout(**dict.fromkeys(["word", *_WORD_SUM_FIELDS], "<i8"))
_WORD_SHUFFLE_LAYOUT = CompressedLayout(_WORD_LAYOUT, _WORD_SUM_FIELDS, ["word"])
_WORD_COUNT_COLUMNS = ["size", "total", *(f"words_{name}" for name in _LOW_COUNTS)]
_RARE_BIGRAM_LAYOUT = RecordLayout(**_BIGRAM_LAYOUT.fields, unigram="<f8")


def hash_pair(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 64-bit hashes into one order-dependent hash."""
    return mix64(first.view(np.uint64) + GOLDEN_GAMMA).view(np.int64) + second


# The code of the bigram START START.
_START_CODE = 1 << _SLOT_BITS


class CommonWords:
    """The most probable word in each of ``COMMON_PLACES`` hash slots, with p(w), γ(w) and N(· w ·).

    A common word is encoded as its rank, and a bigram of common words as both ranks packed together.
    All other words and bigrams are encoded as their hash with the sign bit set. The statistics keep
    the precision of the input table; the ranks don't depend on it.
    """

    def __init__(self, table: pa.Table):
        rounded_probs = table["unigram"].to_numpy().astype(np.float32)
        table = table.take(np.lexsort((table["word"].to_numpy(), -rounded_probs)))
        words = table["word"].to_numpy()
        is_word = ~np.isin(words, _RESERVED)
        ranks = np.where(is_word, np.cumsum(is_word) + _RESERVED[-1], words)
        # Each slot stores hash XOR rank, so only XOR with the matching hash gives an in-range rank.
        self.masked = np.zeros(COMMON_PLACES, np.int64)
        self.masked[words % COMMON_PLACES] = words ^ ranks
        stats = np.ones((3, COMMON_PLACES), table["unigram"].to_numpy().dtype)
        stats[:, ranks] = [table[name].to_numpy() for name in _WORD_STAT_COLUMNS]
        self.unigram, self.backoff, self.followed = stats

    @classmethod
    def broadcast(cls, spark: SparkSession, folder: str) -> Broadcast:
        table = (
            spark.read.schema(_COMMON_WORDS_SCHEMA)
            .parquet(f"{folder}/common")
            .toArrow()
        )
        return spark.sparkContext.broadcast(cls(table))

    def _unmasked(self, words: np.ndarray) -> np.ndarray:
        return self.masked.take(words & (len(self.masked) - 1)) ^ words

    def are_rare(self, words: np.ndarray) -> np.ndarray:
        return self._unmasked(words).view(np.uint64) >= len(self.masked)

    def codes(self, words: np.ndarray) -> np.ndarray:
        ranks = self._unmasked(words)
        return np.where(
            ranks.view(np.uint64) < len(self.masked), ranks, words | _SIGN_BIT
        )

    def pair_codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        first_ranks = self._unmasked(first)
        second_ranks = self._unmasked(second)
        codes = (first_ranks + 1) << _SLOT_BITS | second_ranks
        rare_indices = np.flatnonzero(
            (first_ranks | second_ranks).view(np.uint64) >= len(self.masked)
        )
        codes[rare_indices] = (
            hash_pair(first[rare_indices], second[rare_indices]) | _SIGN_BIT
        )
        return codes

    @staticmethod
    def ranks(pair_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode bigrams of common words into the ranks of their first and second words."""
        return (pair_codes >> _SLOT_BITS) - 1, pair_codes & ((1 << _SLOT_BITS) - 1)


def word_sections(words: np.ndarray) -> np.ndarray:
    """Return each word's section. START, END and UNKNOWN are in section 0."""
    return words.astype(np.uint8) // (256 // NUM_SECTIONS)


def bigram_sections(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (3 * word_sections(first) + word_sections(second)) & (NUM_SECTIONS - 1)


def get_sections_for_pass(turn: int, passes: int) -> range:
    return range(NUM_SECTIONS * turn // passes, NUM_SECTIONS * (turn + 1) // passes)


class HashedTokens:
    """The concatenated word hashes of a batch of texts, with END after each text.

    Each pass selects positions by the low byte of the hashes and builds trigrams only for those.
    """

    def __init__(self, texts: list[bytes]):
        chunk_starts = run_starts(
            sizes_to_offsets([len(text) for text in texts])[:-1] // _HASHED_BYTES
        ).tolist()
        hashes, sizes = [], []
        for start, end in pairwise([*chunk_starts, len(texts)]):
            # Append a placeholder word to each text, to be replaced by END.
            words = Words(
                [text + b" ." for text in texts[start:end]], _NORMALIZATION_TABLE
            )
            clamped_hashes = np.maximum(words.hashes(), 1 << _SLOT_BITS).view(np.int64)
            clamped_hashes[words.bounds[1:] - 1] = END
            hashes.append(clamped_hashes)
            sizes.append(words.counts)
        self.words = np.concatenate(hashes)
        self.bounds = sizes_to_offsets(np.concatenate(sizes))
        self._low_bytes = self.words.astype(np.uint8)
        self._pair_sections = bigram_sections(
            np.roll(self._low_bytes, 1), self._low_bytes
        )

    def by_word(self, sections: range) -> np.ndarray:
        """Return the positions of the words in the given sections."""
        return _indices_in_sections(word_sections(self._low_bytes), sections)

    def by_suffix(self, sections: range) -> np.ndarray:
        """Return the positions that end a bigram in the given sections."""
        return _indices_in_sections(self._pair_sections, sections)

    def by_history(self, sections: range) -> np.ndarray:
        """Return the positions whose preceding bigram is in the given sections."""
        history_sections = np.roll(self._pair_sections, 1)
        history_sections[self.bounds[:-1]] = 0
        return _indices_in_sections(history_sections, sections)

    def trigrams(self, positions: np.ndarray) -> Records:
        """Return the trigram ending at each position, padded with START at the start of a text."""
        previous, earlier = (
            self.words.take(positions - n, mode="wrap") for n in (1, 2)
        )
        earlier[(previous == END) | (earlier == END)] = START
        previous[previous == END] = START
        return {
            "earlier": earlier,
            "previous": previous,
            "predicted": self.words[positions],
        }

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        sizes = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(sizes)), sizes)


def _indices_in_sections(sections: np.ndarray, section_range: range) -> np.ndarray:
    return np.flatnonzero(
        (sections >= section_range.start) & (sections < section_range.stop)
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the n-gram counts of counts."""
    frequencies = counts_of_counts[1:5].astype(float)
    if frequencies.all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * frequencies[0]
            / (frequencies[0] + 2 * frequencies[1])
            * frequencies[1:]
            / frequencies[:-1]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


class TrigramModel:
    """A stored trigram model. ``unseen`` is p(w) of an unknown word, or ``None`` for an empty model.

    ``entries`` holds these values, indexed by ``key`` (a word hash or bigram code) and ``earlier``:

        w     FACTOR    p(w)
        w     BACKOFF   γ(w)
        b w   BIGRAM    p(w | b)
        b w   FACTOR    p(w | b) / (γ(b) · p(w)), times the default γ(b w) unless w is END
        b w   BACKOFF   γ(b w) divided by the default, where they differ
        b w   a         boost(a b w)

    Usually all of a history's trigrams occur once, so the default γ is the singleton discount. A
    bigram of ``common`` words has no BIGRAM or FACTOR entry, as both are derived from its number of
    trigrams. The discounts for that are stored under UNKNOWN, with the negated count as ``earlier``.

    A common word's own values are stored only in ``common``. Entries are stored packed, with the
    section of their word or bigram as ``shard``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        is_constant = col("key").isin(START, _START_CODE, UNKNOWN)
        rows = sorted(self.entries(range(1)).filter(is_constant).collect())
        constants = {(row.key, row.earlier): row.value for row in rows}
        self.unseen = constants.get((UNKNOWN, FACTOR))
        self.usual_backoff = constants.get((_START_CODE, FACTOR))
        self.pair_discounts = np.array(
            [constants.get((UNKNOWN, -n), 0.0) for n in range(4)]
        )
        self.common = CommonWords.broadcast(spark, folder) if rows else None
        self.opening_backoff = math.prod(
            row.value for row in rows if row.key != UNKNOWN
        )

    def packed(self, sections: range = range(NUM_SECTIONS)) -> DataFrame:
        """Read the entries in the given sections as packed ``ENTRY_LAYOUT`` rows.

        The sections are spread over every file, so partitions are coalesced in proportion to the
        fraction of sections read.
        """
        ship_package(self.spark)
        packed_df = self.spark.read.schema(ENTRY_LAYOUT.schema).parquet(
            f"{self.folder}/entries"
        )
        n_partitions = (
            packed_df.rdd.getNumPartitions() * len(sections) // NUM_SECTIONS + 1
        )
        return packed_df.filter(
            f"shard >= {sections.start} AND shard < {sections.stop}"
        ).coalesce(n_partitions)

    def entries(self, sections: range = range(NUM_SECTIONS)) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(pa.record_batch, ENTRY_LAYOUT.in_lots(batches))

        return self.packed(sections).mapInArrow(unpack, _ENTRY_SCHEMA)

    @classmethod
    def train(cls, docs: DataFrame, folder: str) -> TrigramModel:
        """Count all trigrams in the ``text`` column and write the model to a new folder.

        Null text is treated as empty, and duplicate rows are counted each time. Tasks pre-aggregate
        trigrams per group of texts before the shuffle, and each shard holds only the distinct
        neighbours of its bigrams.
        """
        spark = docs.sparkSession
        n_bytes = count_text_bytes(docs) / WORD_BYTES * _COUNTS.record_bytes
        shards = estimate_num_shards_for_passes(spark, n_bytes, COUNTING_PASSES)

        def write_table(df: DataFrame, mode: str, name: str = "entries") -> None:
            with releasing_shuffles(spark):
                df.write.parquet(f"{folder}/{name}", mode, compression="zstd")

        with work_folder(spark) as work_dir:
            suffix_passes = _count_trigrams(docs, shards, "previous", "predicted")
            schema = _schema_with_counts(_BIGRAM_LAYOUT, _BIGRAM_COUNT_COLUMNS)
            pass_dfs = [
                settle(grouped.applyInArrow(_count_bigrams, schema), work_dir)
                for grouped in suffix_passes
            ]
            bigrams = reduce(DataFrame.union, pass_dfs)
            n_bigrams, *count_freqs = bigrams.agg(
                *map(F.sum, _BIGRAM_COUNT_COLUMNS)
            ).first()
            if not n_bigrams:
                write_table(spark.createDataFrame([], ENTRY_LAYOUT.schema), "error")
                return cls(spark, folder)
            bigram_discounts, trigram_discounts = (
                discounts(np.append(0, n)) for n in (count_freqs[:4], count_freqs[4:])
            )
            bigrams = bigrams.select(*_BIGRAM_LAYOUT.fields)
            word_shards = estimate_num_shards(
                spark, n_bigrams * _RARE_BIGRAM_LAYOUT.record_bytes
            )
            partitioner = partial(_assign_word_shards, COMMON_PLACES, word_shards)
            words = settle(_words(bigrams, partitioner), work_dir)
            word_stats = _WordStats(words, bigram_discounts)
            common_df = settle(_select_common_words(words, word_stats), work_dir)
            float_columns = {
                name: col(name).cast("float") for name in _WORD_STAT_COLUMNS
            }
            write_table(common_df.withColumns(float_columns), "error", "common")
            common = spark.sparkContext.broadcast(CommonWords(common_df.toArrow()))
            builder = _LowerOrderBuilder(
                common, word_stats, partitioner, float(trigram_discounts[1])
            )
            write_table(
                builder.of_pairs(bigrams, words).union(builder.of_words(words)), "error"
            )

        def build_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _entries(
                _merge_trigram_batches(batches), trigram_discounts, common.value
            )

        for histories in _count_trigrams(docs, shards, "earlier", "previous"):
            write_table(
                histories.applyInArrow(build_entries, ENTRY_LAYOUT.schema), "append"
            )
        return cls(spark, folder)


def _count_trigrams(
    docs: DataFrame, shards: int, first: str, second: str
) -> Iterator[GroupedData]:
    """Yield each pass's partial trigram counts, sharded by the ``first`` and ``second`` fields."""
    passes = COUNTING_PASSES
    select_positions = (
        HashedTokens.by_suffix if second == "predicted" else HashedTokens.by_history
    )

    def count_partition(turn: int, groups: TextGroups) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for _, texts in groups:
            tokens = HashedTokens(texts)
            positions = select_positions(tokens, get_sections_for_pass(turn, passes))
            trigrams = _sum_trigram_counts(
                tokens.trigrams(positions)
                | {"count": np.ones(len(positions), np.int64)}
            )
            yield _COUNTS.pack(
                hash_pair(trigrams[first], trigrams[second]) % (shards // passes),
                **trigrams,
            )

    texts = docs.select("text")
    for turn in range(passes):
        yield map_texts(
            texts, partial(count_partition, turn), _COUNTS.schema, GROUP_BYTES
        ).groupBy("shard")


def _sum_trigram_counts(trigrams: Records) -> Records:
    """Sum the counts for each distinct trigram."""
    keys = hash_pair(
        hash_pair(trigrams["previous"], trigrams["predicted"]), trigrams["earlier"]
    )
    order = argsort_hashes(keys)
    starts = run_starts(keys[order])
    return select(trigrams, order[starts]) | {
        "count": sum_runs(trigrams["count"][order], starts)
    }


def _merge_trigram_batches(batches: Iterable[pa.RecordBatch]) -> Records:
    """Merge a shard's partial trigram counts incrementally, one batch at a time."""
    totals = dict.fromkeys(_COUNTS.fields, np.zeros(0, np.int64))
    for batch in map(_COUNTS.unpack, batches):
        totals = _sum_trigram_counts(
            {name: np.append(totals[name], batch[name]) for name in totals}
        )
    return totals


def _schema_with_counts(layout: RecordLayout, count_columns: list[str]) -> str:
    return ", ".join([layout.schema, *(f"{name} long" for name in count_columns)])


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a shard's bigrams *b w* with their continuation counts N(· b w), as packed rows.

    Each row also holds the number of its bigrams that don't end a text, and the counts of counts
    (``_LOW_COUNTS``) for its bigrams and their trigrams.
    """
    trigrams = _merge_trigram_batches(batches)
    keys = hash_pair(trigrams["previous"], trigrams["predicted"])
    order = argsort_hashes(keys)
    starts = run_starts(keys[order])
    counts = trigrams["count"][order]
    first_indices = order[starts]
    continuation_counts = np.diff(starts, append=len(keys))
    words = {
        name: trigrams[name].take(first_indices) for name in ("previous", "predicted")
    }
    rows = _BIGRAM_LAYOUT.pack(
        np.arange(len(starts)) // _RECORDS_PER_ROW, **words, count=continuation_counts
    )
    row_starts = np.arange(0, len(starts), _RECORDS_PER_ROW)
    row_totals = [
        np.add.reduceat(words["predicted"] != END, row_starts),
        *(
            np.add.reduceat(continuation_counts == n, row_starts)
            for n in _LOW_COUNTS.values()
        ),
        *(
            np.add.reduceat(counts == n, starts[row_starts])
            for n in _LOW_COUNTS.values()
        ),
    ]
    yield pa.record_batch(
        [*rows.columns, *row_totals], [*rows.schema.names, *_BIGRAM_COUNT_COLUMNS]
    )


def _discounted_mass(
    discount: np.ndarray, size: ArrayLike, once: ArrayLike, twice: ArrayLike
) -> ArrayLike:
    """Return the mass discounted from ``size`` n-grams, given how many have count 1 and count 2."""
    _, d1, d2, d3_plus = discount.tolist()
    return once * d1 + twice * d2 + (size - once - twice) * d3_plus


def _assign_word_shards(places: int, shards: int, words: np.ndarray) -> np.ndarray:
    """Return each word's shard. Words that collide on a common-word slot share a shard."""
    return (words & (places - 1)) % shards


def _words(bigrams: DataFrame, partitioner: Callable) -> DataFrame:
    """Aggregate each word's ``_WORD_SUM_FIELDS`` over all bigrams, packed by shard.

    Each row also holds the number of its words that have a predecessor, their total N(· w), and
    their counts of counts (``_LOW_COUNTS``).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_BIGRAM_LAYOUT.unpack, batches):
            words = np.append(batch["previous"], batch["predicted"])
            order = argsort_hashes(words)
            starts = run_starts(words.take(order))
            # The count is 0 for the second word of each bigram.
            counts = np.append(batch["count"], 0).take(order, mode="clip")
            agg_inputs = counts == 0, counts, counts > 0, counts == 1, counts == 2
            sums = {
                name: sum_runs(values, starts)
                for name, values in zip(_WORD_SUM_FIELDS, agg_inputs)
            }
            words = words.take(order[starts])
            yield _WORD_SHUFFLE_LAYOUT.pack(partitioner(words), word=words, **sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = dict(zip(_WORD_LAYOUT.fields, _WORD_SHUFFLE_LAYOUT.sums(batches)))
        words, preceded = sums["word"], sums["preceded"]
        rows = _WORD_LAYOUT.pack(np.arange(len(words)) // _RECORDS_PER_ROW, **sums)
        row_starts = np.arange(0, len(words), _RECORDS_PER_ROW)
        agg_inputs = (
            preceded > 0,
            preceded,
            *(preceded == n for n in _LOW_COUNTS.values()),
        )
        row_totals = (np.add.reduceat(values, row_starts) for values in agg_inputs)
        columns = [partitioner(words[row_starts]), *rows.columns[1:], *row_totals]
        yield pa.record_batch(columns, [*rows.schema.names, *_WORD_COUNT_COLUMNS])

    partial_sums = bigrams.mapInArrow(
        compute_partial_sums, _WORD_SHUFFLE_LAYOUT.schema
    ).groupBy("shard")
    return partial_sums.applyInArrow(
        merge_partial_sums, _schema_with_counts(_WORD_LAYOUT, _WORD_COUNT_COLUMNS)
    )


class _WordStats:
    """Computes word statistics from the rows of ``_words``. ``unseen`` is p(w) of an unknown word."""

    def __init__(self, words: DataFrame, bigram_discounts: np.ndarray):
        vocab_size, self.total, *count_freqs = words.agg(
            *map(F.sum, _WORD_COUNT_COLUMNS)
        ).first()
        self.of_pairs = bigram_discounts
        self.of_words = discounts(np.append(0, count_freqs))
        self.unseen = (
            _discounted_mass(self.of_words, vocab_size, *count_freqs[:2])
            / self.total
            / (vocab_size + 1)
        )

    def of(self, rows: pa.Table | pa.RecordBatch) -> Records:
        """Return each ``word`` with its ``_WORD_STAT_COLUMNS``. Values undefined for START or END are 1."""
        words, preceded, followed, *successor_counts = _WORD_LAYOUT.unpack(
            rows
        ).values()
        discounted = preceded - self.of_words.take(preceded, mode="clip")
        divisor = followed.clip(1)
        return {
            "word": words,
            "unigram": np.where(preceded > 0, discounted / self.total + self.unseen, 1),
            "backoff": np.where(
                followed > 0,
                _discounted_mass(self.of_pairs, *successor_counts) / divisor,
                1,
            ),
            "followed": divisor.astype(float),
        }


def _select_common_words(words: DataFrame, word_stats: _WordStats) -> DataFrame:
    """Select the most probable word per ``CommonWords`` slot. Reserved IDs keep their own slots."""
    mask = COMMON_PLACES - 1

    def select_top_per_slot(rows: pa.Table) -> pa.Table:
        stats = word_stats.of(rows)
        slots = stats["word"] & mask
        rounded_stats = [stats[name].astype(np.float32) for name in _WORD_STAT_COLUMNS]
        order = np.lexsort((stats["word"], *reversed(rounded_stats), slots))[::-1]
        order = order[((slots >= len(_RESERVED)) | (slots == stats["word"]))[order]]
        return pa.table(select(stats, order[run_starts(slots[order])]))

    return words.groupBy("shard").applyInArrow(
        select_top_per_slot, _COMMON_WORDS_SCHEMA.replace("float", "double")
    )


class _LowerOrderBuilder:
    """Builds the entries for rare words and for bigrams that contain a rare word.

    A bigram is shuffled only to the shards of its rare words, which avoids skew from common words.
    """

    def __init__(
        self,
        common: Broadcast,
        word_stats: _WordStats,
        partitioner: Callable,
        default_backoff: float,
    ):
        self.common = common
        self.figures = word_stats
        self.shard_of = partitioner
        self.discount = word_stats.of_pairs
        self.usual_backoff = default_backoff

    def of_words(self, words: DataFrame) -> DataFrame:
        """Build the entries for rare words, START, END and the model's constants."""
        constants = [
            (UNKNOWN, FACTOR, self.figures.unseen),
            (_START_CODE, FACTOR, self.usual_backoff),
        ]
        constants += [(UNKNOWN, -count, self.discount[count]) for count in (1, 2, 3)]
        keys, entry_types, values = map(np.array, zip(*constants))
        packed = pa.table(_packed(word_sections(keys), keys, entry_types, values))
        constants_df = words.sparkSession.createDataFrame(packed, ENTRY_LAYOUT.schema)
        return words.mapInArrow(self._word_entries, ENTRY_LAYOUT.schema).union(
            constants_df
        )

    def of_pairs(self, bigrams: DataFrame, words: DataFrame) -> DataFrame:
        """Build the bigram entries. Bigrams of two rare words first look up p(w) of the second word."""
        schema = _RARE_BIGRAM_LAYOUT.schema

        def join_word_stats(
            sharded_df: DataFrame, transform: Callable, output_schema: str
        ) -> DataFrame:
            def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
                return pa.table(
                    transform(_RARE_BIGRAM_LAYOUT.unpack(left), self.figures.of(right))
                )

            cogrouped = sharded_df.groupBy("shard").cogroup(words.groupBy("shard"))
            return cogrouped.applyInArrow(join_shard, output_schema)

        one_rare_df, both_rare_df = (
            bigrams.mapInArrow(partial(self._deal_pairs, n), schema) for n in (1, 2)
        )
        sharded_df = one_rare_df.union(
            join_word_stats(both_rare_df, self._forward, schema)
        )
        return join_word_stats(sharded_df, self._pair_entries, ENTRY_LAYOUT.schema)

    def _word_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for stats in map(self.figures.of, batches):
            words = stats["word"]
            needs_entry = self.common.value.codes(words) < len(_RESERVED)
            unigram_indices, backoff_indices = (
                np.flatnonzero(needs_entry & (words != n)) for n in (START, END)
            )
            keys = np.append(words[unigram_indices], words[backoff_indices])
            entry_types = np.repeat(
                [FACTOR, BACKOFF], [len(unigram_indices), len(backoff_indices)]
            )
            values = np.append(
                stats["unigram"][unigram_indices], stats["backoff"][backoff_indices]
            )
            yield _packed(word_sections(keys), keys, entry_types, values)

    def _deal_pairs(
        self, n_rare_words: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Select bigrams with exactly ``n_rare_words`` rare words and shard them by the last rare word."""
        are_rare = self.common.value.are_rare
        for bigrams in map(_BIGRAM_LAYOUT.unpack, batches):
            first_is_rare = are_rare(bigrams["previous"])
            second_is_rare = are_rare(bigrams["predicted"])
            indices = np.flatnonzero(
                np.add(first_is_rare, second_is_rare, dtype=np.int8) == n_rare_words
            )
            bigrams = select(bigrams, indices)
            shard_keys = np.where(
                second_is_rare[indices], bigrams["predicted"], bigrams["previous"]
            )
            yield _RARE_BIGRAM_LAYOUT.pack(
                self.shard_of(shard_keys), **bigrams, unigram=np.zeros(len(indices))
            )

    def _forward(self, bigrams: Records, shard_stats: Records) -> pa.RecordBatch:
        unigram, _, _ = self._figures_of(bigrams["predicted"], shard_stats)
        return _RARE_BIGRAM_LAYOUT.pack(
            self.shard_of(bigrams["previous"]), **bigrams | {"unigram": unigram}
        )

    def _pair_entries(self, bigrams: Records, shard_stats: Records) -> pa.RecordBatch:
        previous, predicted, counts, joined_unigram = (
            bigrams[name] for name in _RARE_BIGRAM_LAYOUT.fields
        )
        unigram, _, _ = self._figures_of(predicted, shard_stats)
        _, backoff, followed = self._figures_of(previous, shard_stats)
        backoff_prob = backoff * np.where(joined_unigram > 0, joined_unigram, unigram)
        bigram_prob = (
            counts - self.discount.take(counts, mode="clip")
        ) / followed + backoff_prob
        factor = (
            bigram_prob
            / backoff_prob
            * np.where(predicted == END, 1, self.usual_backoff)
        )
        entry_types = np.tile([BIGRAM, FACTOR], len(counts))
        values = np.ravel([bigram_prob, factor], "F")
        codes = hash_pair(previous, predicted) | _SIGN_BIT
        sections = bigram_sections(previous, predicted)
        return _packed(sections.repeat(2), codes.repeat(2), entry_types, values)

    def _figures_of(self, words: np.ndarray, shard_stats: Records) -> np.ndarray:
        """Look up word statistics in the common-word table and this shard. Missing words get NaN."""
        common = self.common.value
        codes = common.codes(words)
        stats_by_rank = common.unigram, common.backoff, common.followed
        stats = np.where(
            codes < 0,
            np.nan,
            [column.take(codes, mode="clip") for column in stats_by_rank],
        )
        word_indices, stat_indices = match_keys(words, shard_stats["word"])
        stats[:, word_indices] = [
            shard_stats[name][stat_indices] for name in _WORD_STAT_COLUMNS
        ]
        return stats


def _entries(
    trigrams: Records, discount: np.ndarray, common: CommonWords
) -> pa.RecordBatch:
    """Build the model entries for a shard of distinct trigrams.

    The shard must contain every trigram of each of its histories.
    """
    earlier, previous, predicted, counts = (trigrams[name] for name in _COUNTS.fields)
    history_rows, history_ids = factorize_keys(hash_pair(earlier, previous))
    row_discounts = discount.take(counts, mode="clip")
    backoff_mass = np.bincount(history_ids, row_discounts)
    totals = np.bincount(history_ids, counts)
    has_repeats = totals > np.bincount(history_ids)
    first = np.append(previous, earlier[history_rows[has_repeats]])
    second = np.append(predicted, previous[history_rows[has_repeats]])
    return _packed(
        bigram_sections(first, second),
        common.pair_codes(first, second),
        np.append(common.codes(earlier), np.full(has_repeats.sum(), BACKOFF)),
        np.append(
            (counts - row_discounts) / backoff_mass[history_ids],
            (backoff_mass / totals)[has_repeats] / discount[1],
        ),
    )


def _packed(
    sections: np.ndarray, keys: np.ndarray, earlier: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries sorted by section, sign of ``earlier`` and key, the order that compresses best."""
    # Shift common-bigram codes into the high bits, which are fast to sort by.
    code_bits = _SLOT_BITS + COMMON_PLACES.bit_length()
    order = argsort_hashes(
        np.where(keys >> code_bits == 0, keys << (63 - code_bits), keys)
    )
    order = order[np.argsort(earlier[order] < 0, kind="stable")]
    entries = select({"key": keys, "earlier": earlier, "value": values}, order)
    return ENTRY_LAYOUT.pack(sections[order], _STORED_ZSTD_LEVEL, **entries)
