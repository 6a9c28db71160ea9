"""Near-duplicate document clustering using MinHash with tensored banding and exact verification.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Drop half-keys that occur in only one set, and pair the rest into hash table keys.
3. Compare sets assigned to the same bucket leader. This connects most of each cluster.
4. Exhaustively compare the sets in buckets that still span multiple components.
"""

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.llm.components import find_connected_components
from freightloom.llm.minhash import TensoredBands, digest, shingle_sets
from freightloom.llm.runtime import join_by_id, settle, apply_text_udf
from freightloom.llm.verification import BLOCK_SHINGLES, SimilarityVerifier
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import work_folder


def find_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in the component) and ``kept`` (whether the row has that id). Every edge is verified against
    the full shingle sets. A pair exactly at the threshold shares no bucket with probability
    ``miss_rate``. Candidates are never dropped because of bucket size.

    Texts that are null or have no words match nothing. Rows with the same id are treated as one
    document and can match on any of their texts. Rows with a null id are kept with no component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    bands = TensoredBands.for_similarity(threshold, miss_rate)

    with work_folder(docs.sparkSession) as scratch_dir:
        signatures = settle(
            _compute_signatures(texts, shingle_words, bands), scratch_dir
        )
        eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        agg_exprs = named(doc_id="min(doc_id)", half_keys="any_value(half_keys)")
        unique_sets = settle(
            eligible.groupBy("set_id", "check", "n_shingles").agg(*agg_exprs),
            scratch_dir,
        )
        buckets = _find_candidate_buckets(unique_sets, scratch_dir)

        leader_cells = settle(_build_leader_cells(buckets, unique_sets), scratch_dir)
        candidates = join_by_id(
            texts, leader_cells.select("doc_id"), "left_semi"
        ).distinct()
        verifier = SimilarityVerifier(
            settle(candidates, scratch_dir),
            shingle_words,
            threshold,
            block_shingles,
            scratch_dir,
        )
        edges = _link_exact_duplicates(eligible, unique_sets).union(
            verifier.likely_links(leader_cells)
        )
        components = find_connected_components(settle(edges, scratch_dir), scratch_dir)

        unresolved_cells = settle(
            _build_unresolved_cells(buckets, unique_sets, components), scratch_dir
        )
        missed_edges = settle(verifier.all_links(unresolved_cells), scratch_dir)
        if not missed_edges.isEmpty():
            components = find_connected_components(
                components.union(missed_edges), scratch_dir
            )

        labelled = lookup_join(
            signatures.select("doc_id", "n_shingles"), components, ["doc_id"]
        )
        output_cols = named(
            component_id="coalesce(other, doc_id)", kept="other IS NULL"
        )
        return settle(labelled.select("doc_id", "n_shingles", *output_cols))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows kept by ``find_components``, deduplicated on ``doc_id`` and ``text``."""
    id_counts = find_components(docs, **options).groupBy("doc_id", "kept").count()
    flagged_ids = settle(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = join_by_id(docs, flagged_ids.select("doc_id"), "left_anti")
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    docs_to_dedup = join_by_id(docs, duplicate_ids, "left_semi").unionByName(
        docs.filter("doc_id IS NULL")
    )
    return unique_docs.filter("doc_id IS NOT NULL").union(
        docs_to_dedup.dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    def hash_batch(batch: list[bytes]) -> list[tuple]:
        sets = shingle_sets(batch, shingle_words)
        keys = iter(bands.half_keys([shingles for shingles in sets if len(shingles)]))
        return [
            (len(shingles), *digest(shingles), next(keys) if len(shingles) else [])
            for shingles in sets
        ]

    return_type = (
        "struct<n_shingles: long, set_id: long, check: long, half_keys: array<long>>"
    )
    signatures = texts.select(
        "doc_id", apply_text_udf("text", hash_batch, return_type).alias("signature")
    )
    return signatures.select("doc_id", "signature.*")


def _link_exact_duplicates(signatures: DataFrame, unique_sets: DataFrame) -> DataFrame:
    canonical_ids = unique_sets.selectExpr("set_id", "check", "doc_id AS other")
    matched = lookup_join(
        signatures,
        canonical_ids,
        ["set_id", "check"],
        spread=SaltingStrategy(signatures, "doc_id"),
    )
    return matched.filter("doc_id > other").select("doc_id", "other")


def _find_candidate_buckets(unique_sets: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the members of each non-singleton bucket, with the minimum ``set_id`` as ``leader``."""
    half_keys = unique_sets.selectExpr("set_id", "explode(half_keys) AS bucket")
    shared_keys = (
        _drop_singleton_buckets(half_keys)
        .groupBy("set_id")
        .agg(*named(half_keys="collect_list(bucket)"))
    )
    left_keys = settle(shared_keys, scratch_dir).selectExpr(
        "set_id",
        "explode(filter(half_keys, key -> key % 2 = 0)) AS left_key",
        "filter(half_keys, key -> key % 2 != 0) AS right_keys",
    )
    key_pairs = left_keys.selectExpr(
        "set_id", "left_key", "explode(right_keys) AS right_key"
    )
    entries = key_pairs.selectExpr("set_id", "xxhash64(left_key, right_key) AS bucket")
    return settle(_drop_singleton_buckets(entries), scratch_dir)


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries from buckets with more than one member, adding each bucket's ``leader``."""
    bucket_stats = entries.groupBy("bucket").agg(
        *named(leader="min(set_id)", size="count(*)")
    )
    shared_buckets = bucket_stats.filter("size > 1").drop("size")
    return lookup_join(
        entries,
        shared_buckets,
        ["bucket"],
        "inner",
        spread=SaltingStrategy(entries, "set_id"),
    )


def _build_leader_cells(buckets: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Group sets into cells by their most frequent bucket leader, including the leader itself."""
    assignments = buckets.groupBy("set_id").agg(*named(cell="mode(leader, true)"))
    members = assignments.selectExpr(
        "cell", "explode(array(set_id, cell)) AS set_id"
    ).distinct()
    set_metadata = unique_sets.selectExpr(
        "set_id", "doc_id", "doc_id AS label", "n_shingles"
    )
    return members.join(set_metadata, "set_id")


def _build_unresolved_cells(
    buckets: DataFrame, unique_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, labelled by component.

    Buckets with the same minimum component id are merged into one cell, so sets that collide in
    hundreds of hash tables are still sent for comparison only once.
    """
    labelled = unique_sets.join(components, "doc_id", "left").selectExpr(
        "set_id", "doc_id", "coalesce(other, doc_id) AS label", "n_shingles"
    )
    entries = buckets.select("bucket", "set_id").join(labelled, "set_id")
    label_ranges = entries.groupBy("bucket").agg(
        *named(cell="min(label)", last="max(label)")
    )
    unresolved = label_ranges.filter("cell < last").drop("last")
    members = lookup_join(
        buckets,
        unresolved,
        ["bucket"],
        "inner",
        spread=SaltingStrategy(buckets, "set_id"),
    )
    return members.select("cell", "set_id").distinct().join(labelled, "set_id")
