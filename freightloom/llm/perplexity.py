"""Score document quality by perplexity under a language model trained on trusted text."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from freightloom.functions.columns import named
from freightloom.llm import kneser_ney
from freightloom.llm.arrays import (
    factorize_keys,
    argsort_hashes,
    match_keys,
    run_starts,
    sum_runs,
    hash_keys,
    expand_runs,
)
from freightloom.llm.exchange import (
    LOAD_SAMPLE_FRACTION,
    CompressedLayout,
    RecordLayout,
    Records,
    TrimmedLayout,
    select,
    estimate_num_shards_for_passes,
)
from freightloom.llm.kneser_ney import (
    BACKOFF,
    BIGRAM,
    END,
    ENTRY_LAYOUT,
    FACTOR,
    UNKNOWN,
    HashedTokens,
    TrigramModel,
    hash_pair,
    get_sections_for_pass,
)
from freightloom.llm.runtime import TextGroups, freeze_imports, map_texts, settle
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.operators.ordered import assign_range_blocks, running_totals
from freightloom.sources.scratch import work_folder

MAX_BROADCAST_IDS = 4_000_000
# Losses are fixed-point integers, so their sums don't depend on the order of addition.
_LOSS_SCALE = 1 << 20
# Loss aggregation holds only one record per text, so it needs fewer shards than the join.
_SHARDS_PER_SUM = 4
# Sentinels for requests whose key is a word or a precomputed loss. No trigram starts with either.
_WORD, _KNOWN_LOSS = END, UNKNOWN

_REQUEST_LAYOUT = RecordLayout(key="<i8", earlier="<i8", text_key="<i8")
# A common word's code takes 1-3 bytes. A bigram code holds two word codes, three bytes apart.
_WORD_BYTE_MASKS = (0b1, 0b11, 0b111)
_BIGRAM_BYTE_MASKS = [
    first << 3 | second for first in _WORD_BYTE_MASKS for second in _WORD_BYTE_MASKS
]
_REQUEST_SHUFFLE_LAYOUT = TrimmedLayout(
    "text_key", key=_BIGRAM_BYTE_MASKS, earlier=_WORD_BYTE_MASKS
)
_LOSS_LAYOUT = RecordLayout(text_key="<i8", loss="<i8", tokens="<i8")
_LOSS_SHUFFLE_LAYOUT = CompressedLayout(_LOSS_LAYOUT, ["loss", "tokens"], ["text_key"])


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` of documents labelled with ``quality`` 1 and not labelled toxic.

    Up to ``MAX_BROADCAST_IDS`` trusted ids are broadcast; larger sets use a shuffle join.
    """
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    can_broadcast = trusted_ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        broadcast(trusted_ids) if can_broadcast else trusted_ids, "doc_id", "left_semi"
    ).select("text")


def score(docs: DataFrame, model: TrigramModel, passes: int = 8) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` (end token included) per row.

    Each trigram is joined to the model shard that holds its last two words. Rare words are also
    joined to their own shards. This shuffles several times the input size, so the join is split
    into ``passes`` scans, each covering a subset of the shards, without affecting the result.

    A row's score depends only on its text. Perplexity is null if the text is null or has no words,
    and is null for every row if the model is empty.
    """
    spark = docs.sparkSession
    keyed_df = docs.selectExpr(
        "doc_id", "lang", "text", "xxhash64(coalesce(text, '')) AS text_key"
    )
    if model.unseen is None:
        n_words = r"bigint(regexp_count(coalesce(text, ''), r'\S+'))"
        return keyed_df.select(
            "doc_id", "lang", *named(n_words=n_words, perplexity="double(NULL)")
        )

    with work_folder(spark) as folder:
        size = expr("zeroifnull(octet_length(text)) + 1L")
        sizes_df = settle(keyed_df.withColumn("size", size).drop("text"), folder)
        keys_df, (n_bytes,) = sizes_df.drop("size"), sizes_df.agg(F.sum("size")).first()
        join = _ShardedJoin(keyed_df, n_bytes or 0, model, passes)
        pass_losses = [
            settle(join.losses(pass_index), folder) for pass_index in range(passes)
        ]
        losses_df = reduce(DataFrame.union, pass_losses).unionByName(
            keys_df.selectExpr("text_key", "1 AS copies"), allowMissingColumns=True
        )
        text_scores_df = losses_df.groupBy("text_key").agg(
            *named(
                n_words="sum(tokens) DIV sum(copies) - 1",
                perplexity=f"""CASE WHEN sum(tokens) > sum(copies)
                                    THEN exp(sum(loss) / sum(tokens) / {_LOSS_SCALE}) END""",
            )
        )
        scored_df = lookup_join(
            keys_df,
            text_scores_df,
            ["text_key"],
            spread=SaltingStrategy(keys_df, "doc_id"),
        )
        return settle(scored_df.drop("text_key"))


def apply_thresholds(scored_df: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add each language's exact perplexity quantile as ``threshold``, plus a ``kept`` flag.

    Rows at or below the threshold are kept, including ties. Rows with a null perplexity are not.
    Rows with a null ``lang`` form their own group.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    counts_df = (
        scored_df.filter("perplexity IS NOT NULL").groupBy("lang", "perplexity").count()
    )
    blocks = assign_range_blocks(counts_df, ["lang"], ["perplexity"])
    ranked_df = running_totals(blocks, ["lang"], ["perplexity"], rank="count")
    upper_tail_df = ranked_df.filter(f"rank >= {quantile} * rank_of_all")
    thresholds_df = settle(
        upper_tail_df.groupBy("lang").agg(*named(threshold="min(perplexity)"))
    )
    base_df = scored_df.drop("threshold")
    salting = SaltingStrategy(scored_df, "doc_id")
    joined_df = lookup_join(
        base_df, thresholds_df, ["lang"], nulls_match=True, spread=salting
    )
    return joined_df.withColumn(
        "kept", expr("coalesce(perplexity <= threshold, false)")
    )


class _ShardedJoin:
    """Sharded join between the words and trigrams of the texts and the model's entries.

    Shards skewed by frequent words or duplicate texts are salted by document, and their model
    entries are replicated for each salt value.
    """

    def __init__(
        self, df: DataFrame, text_bytes: int, model: TrigramModel, passes: int
    ):
        self.texts = df.selectExpr("text_key", "xxhash64(doc_id) AS salt", "text")
        self.model = model
        self.terms = _ShardScorer(model)
        self.passes = passes
        n_requests = 2 * text_bytes / kneser_ney.WORD_BYTES
        (n_entries,) = model.packed().agg(F.sum("records")).first()
        n_bytes = (
            n_requests * _REQUEST_LAYOUT.record_bytes
            + n_entries * ENTRY_LAYOUT.layout.record_bytes
        )
        self.shards = estimate_num_shards_for_passes(model.spark, n_bytes, passes)
        self.parts = np.ones(self.shards, np.int32)
        sample_df = self._requests(
            self.texts.sample(LOAD_SAMPLE_FRACTION, seed=0),
            range(passes),
            _REQUEST_LAYOUT,
        )
        self.parts = _REQUEST_LAYOUT.overloads(sample_df, self.shards)

    def losses(self, pass_index: int) -> DataFrame:
        """Return each text's total ``loss`` and ``tokens`` count for the shards of one pass."""
        scorer = self.terms
        n_text_shards = math.ceil(self.shards / self.passes / _SHARDS_PER_SUM)

        def score_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, first_words, text_keys = _REQUEST_SHUFFLE_LAYOUT.unpack(
                requests
            ).values()
            is_precomputed = first_words == _KNOWN_LOSS
            is_token = ~is_precomputed & (first_words != _WORD)
            losses = keys.copy()
            lookup_idx = np.flatnonzero(~is_precomputed)
            log_probs = scorer.log_probabilities(
                keys[lookup_idx], first_words[lookup_idx], ENTRY_LAYOUT.unpack(entries)
            )
            losses[lookup_idx] = _to_fixed_point_losses(log_probs)
            run_sums = _sum_losses_by_text(
                {"text_key": text_keys, "loss": losses, "tokens": is_token}
            )
            sums = _sum_losses_by_text(
                select(run_sums, argsort_hashes(run_sums["text_key"]))
            )
            return pa.table(
                _LOSS_SHUFFLE_LAYOUT.pack(sums["text_key"] % n_text_shards, **sums)
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                list(_LOSS_SHUFFLE_LAYOUT.sums(batches)), list(_LOSS_LAYOUT.fields)
            )

        requests = self._requests(
            self.texts, [pass_index], _REQUEST_SHUFFLE_LAYOUT
        ).groupBy("shard")
        cogrouped = requests.cogroup(self._entries(pass_index).groupBy("shard"))
        partial_sums_df = cogrouped.applyInArrow(
            score_shard, _LOSS_SHUFFLE_LAYOUT.schema
        )
        return partial_sums_df.groupBy("shard").applyInArrow(
            merge_partial_sums, "text_key long, loss long, tokens long"
        )

    def _requests(
        self,
        texts_df: DataFrame,
        pass_indices: Sequence[int],
        layout: RecordLayout | CompressedLayout,
    ) -> DataFrame:
        salt_counts = self.parts
        passes = self.passes
        scorer = self.terms

        def build_requests(groups: TextGroups) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            for batch, texts in groups:
                tokens = HashedTokens(texts)
                for pass_index in pass_indices:
                    keys, first_words, text_idx = scorer.requests(
                        tokens, get_sections_for_pass(pass_index, passes)
                    )
                    shards = _shards(keys, pass_index, passes, len(salt_counts))
                    if salt_counts.max() > 1:
                        shards += len(salt_counts) * (
                            batch["salt"].to_numpy()[text_idx] % salt_counts[shards]
                        )
                    text_keys = batch["text_key"].to_numpy()[text_idx]
                    yield layout.pack(
                        shards, key=keys, earlier=first_words, text_key=text_keys
                    )

        return map_texts(
            texts_df, build_requests, layout.schema, kneser_ney.GROUP_BYTES
        )

    def _entries(self, pass_index: int) -> DataFrame:
        salt_counts, passes = self.parts, self.passes

        def partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in ENTRY_LAYOUT.in_lots(batches):
                shards = _shards(records["key"], pass_index, passes, len(salt_counts))
                if salt_counts.max() > 1:
                    row_idx, salts = expand_runs(salt_counts[shards])
                    shards = shards[row_idx] + len(salt_counts) * salts
                    records = select(records, row_idx)
                yield ENTRY_LAYOUT.pack(shards, **records)

        return self.model.packed(get_sections_for_pass(pass_index, passes)).mapInArrow(
            partition_entries, ENTRY_LAYOUT.schema
        )


def _shards(
    keys: np.ndarray, pass_index: int, passes: int, n_shards: int
) -> np.ndarray:
    """Hash-partition keys across the shards of the given pass."""
    hashes = (hash_keys(keys) >> 32) + (1 << 31)
    return pass_index + passes * (hashes * (n_shards // passes) >> 32)


def _to_fixed_point_losses(log_probs: np.ndarray) -> np.ndarray:
    return np.rint(log_probs * -_LOSS_SCALE).astype(np.int64)


def _sum_losses_by_text(losses: Records) -> Records:
    """Sum ``loss`` and ``tokens`` over consecutive records with the same ``text_key``."""
    starts = run_starts(losses["text_key"])
    sums = {name: sum_runs(losses[name], starts) for name in ("loss", "tokens")}
    return {"text_key": losses["text_key"].take(starts), **sums}


class _ShardScorer:
    """Global model state that a task combines with one shard's entries to score its requests."""

    def __init__(self, model: TrigramModel):
        self.common = model.common
        self.unseen = model.unseen
        self.discounts = model.pair_discounts
        self.usual_backoff = model.usual_backoff
        self.opening_backoff = model.opening_backoff

    def requests(self, tokens: HashedTokens, sections: range) -> tuple[np.ndarray, ...]:
        """Return the ``key``, ``earlier`` and text index of each request for the given sections.

        A common word's unigram term is included in its bigram's term if both words are common.
        Otherwise it is computed here and emitted as a precomputed loss.
        """
        vocab = self.common.value
        trigram_idx = tokens.by_suffix(sections)
        trigrams = tokens.trigrams(trigram_idx)
        text_idx = tokens.owners(trigram_idx)
        bigram_codes = vocab.pair_codes(trigrams["previous"], trigrams["predicted"])
        first_words = vocab.codes(trigrams["earlier"])
        rare_idx = np.flatnonzero(bigram_codes < 0)
        word_idx = tokens.by_word(sections)
        word_idx = word_idx.compress(vocab.are_rare(tokens.words[word_idx]))

        last_words = vocab.codes(trigrams["predicted"][rare_idx])
        last_words, loss_text_idx = (
            last_words[last_words >= 0],
            text_idx[rare_idx[last_words >= 0]],
        )
        factors = vocab.unigram[last_words] * np.where(
            last_words == END, self.opening_backoff, 1
        )
        known_losses = np.bincount(
            loss_text_idx,
            _to_fixed_point_losses(np.log(factors * vocab.backoff[last_words])),
        )
        loss_text_idx = np.flatnonzero(known_losses)
        requests_by_type = (
            (bigram_codes, first_words, text_idx),
            (
                tokens.words[word_idx],
                np.full(len(word_idx), _WORD),
                tokens.owners(word_idx),
            ),
            (
                known_losses[loss_text_idx].astype(np.int64),
                np.full(len(loss_text_idx), _KNOWN_LOSS),
                loss_text_idx,
            ),
        )
        keys, first_words, text_idx = map(np.concatenate, zip(*requests_by_type))
        # Keep each text's requests contiguous so that its key is sent to a shard only once.
        order = np.argsort(text_idx, kind="stable")
        return keys.take(order), first_words.take(order), text_idx.take(order)

    def log_probabilities(
        self, keys: np.ndarray, first_words: np.ndarray, entries: Records
    ) -> np.ndarray:
        """Return each word's or trigram's contribution to its text's log probability.

        The backoff weights gamma(a b) and gamma(b) are stored in other shards, so they are applied
        to the previous token instead, whose word is *b* and whose bigram is *a b*. This leaves
        the text's total unchanged.
        """
        unique_idx, inverse_idx = factorize_keys(keys)
        keys = keys[unique_idx]
        is_word = first_words[unique_idx] == _WORD
        entry_idx, key_idx = match_keys(entries["key"], keys)
        tags = entries["earlier"][entry_idx]
        values = entries["value"][entry_idx].astype(float)

        params = np.ones((3, len(keys)))
        factors, backoffs, bigram_probs = params
        factors[is_word] = self.unseen
        is_param = (tags >= FACTOR) & (tags <= BIGRAM)
        params[tags[is_param] - FACTOR, key_idx[is_param]] = values[is_param]
        key_idx = key_idx[~is_param]
        tags = tags[~is_param]
        values = values[~is_param]
        counts = np.bincount(key_idx, minlength=len(keys))
        common_idx = np.flatnonzero(~is_word & (keys >= 0))
        factors[common_idx], bigram_probs[common_idx] = self._of_common_pairs(
            keys[common_idx], counts[common_idx]
        )

        log_probs = np.log(factors * backoffs)[inverse_idx]
        candidates = np.flatnonzero((counts > 0)[inverse_idx])
        matched, trigram_idx = match_keys(
            hash_pair(inverse_idx[candidates], first_words[candidates]),
            hash_pair(key_idx, tags),
        )
        trigram_log_probs = np.log(
            factors[key_idx] * (1 + values / bigram_probs[key_idx]) * backoffs[key_idx]
        )
        log_probs[candidates[matched]] = trigram_log_probs[trigram_idx]
        return log_probs

    def _of_common_pairs(
        self, bigram_codes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive the parameters of common bigrams from their continuation counts N(* b w).

        Returns each bigram's FACTOR multiplied by its second word's term, and its BIGRAM value.
        """
        vocab = self.common.value
        first, second = vocab.ranks(bigram_codes)
        unigram_probs = vocab.unigram[second].astype(float)
        is_end = second == END
        backoff_probs = vocab.backoff[first] * unigram_probs
        discounted_counts = counts - self.discounts.take(counts, mode="clip")
        bigram_probs = discounted_counts / vocab.followed[first] + backoff_probs
        backoffs = vocab.backoff[second] * np.where(counts > 0, self.usual_backoff, 1)
        factors = (
            bigram_probs
            / backoff_probs
            * unigram_probs
            * np.where(is_end, self.opening_backoff, backoffs)
        )
        return factors, bigram_probs
