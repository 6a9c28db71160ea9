"""Corpus processing jobs. Each reads full tables from an input directory and reports on every row."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.functions.columns import named
from freightloom.llm import (
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    repeats,
)
from freightloom.llm.kneser_ney import TrigramModel
from freightloom.llm.main_text import main_text
from freightloom.llm.tables import read_table
from freightloom.llm.token_store import TokenStore
from freightloom.sources.scratch import scratch_folder


def pack_sequences(
    spark: SparkSession,
    input_dir: str,
    max_length: int = 2048,
    vocabulary: str | None = None,
) -> DataFrame:
    """Split documents into sequences of power-of-two lengths and return a manifest with checksums."""
    docs = read_table(spark, input_dir, "documents")
    return packing.build_manifest(
        packing.split_into_chunks(docs, max_length, vocabulary=vocabulary)
    ).drop("ids")


def group_near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Give each document its group of near duplicates, and mark the one of each group to keep."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicates.find_components(docs, shingle_words, threshold)


def score_quality(
    spark: SparkSession,
    input_dir: str,
    quantile: float = 0.9,
    model_dir: str | None = None,
) -> DataFrame:
    """Score perplexity with a model trained on all trusted documents and apply per-language thresholds."""
    docs = read_table(spark, input_dir, "documents")
    trusted_docs = perplexity.select_trusted_documents(
        docs, read_table(spark, input_dir, "labels")
    )
    model = TrigramModel.train(
        trusted_docs, model_dir or scratch_folder(spark, "trigrams")
    )
    return perplexity.apply_thresholds(perplexity.score(docs, model), quantile)


def store_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write token IDs as wavelet matrices, then read them back and summarize each document."""
    docs = read_table(spark, input_dir, "documents")
    store_dir = output_dir or scratch_folder(spark, "tokens")
    stored_docs = TokenStore.write(docs, store_dir, vocabulary=vocabulary).documents()
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sketch_documents(
    spark: SparkSession,
    input_dir: str,
    fraction: float = fingerprints.DEFAULT_SKETCH_FRACTION,
) -> DataFrame:
    """Compute a sketch of each document for estimating its containment in other documents."""
    docs = read_table(spark, input_dir, "documents")
    return docs.select("doc_id", fingerprints.sketch("text", fraction).alias("sketch"))


def identify_languages(
    spark: SparkSession, input_dir: str, per_language: int = 1000
) -> DataFrame:
    """Train a language classifier with a 20% holdout and predict every document's language."""
    is_held_out = named(
        held_out="coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)"
    )
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", *is_held_out
    )
    model = language.train(docs.filter("NOT held_out"), per_language)
    predictions = docs.select(
        "doc_id", "held_out", language.predict_language("text", model).alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def remove_repeated_passages(
    spark: SparkSession, input_dir: str, window: int = 50
) -> DataFrame:
    """Remove spans that already occur in an earlier document and summarize the remaining text."""
    deduplicated = repeats.remove_duplicate_spans(
        read_table(spark, input_dir, "documents"), window
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def find_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII spans: addresses and phone, card and account numbers."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_types = personal_data.BASE_PII_TYPES
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(found, s -> s.kind = '{kind}')))"
        for kind in pii_types
    }
    base_spans_expr = format_spans_sql(f"filter(found, s -> s.kind IN {pii_types})")
    docs = read_table(spark, input_dir, "documents")
    pii_spans = docs.select("doc_id", personal_data.find_spans("text").alias("found"))
    return pii_spans.select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=f"sha2({base_spans_expr}, 256)",
            spans=format_spans_sql("found"),
        ),
    )


def find_benchmark_overlap(
    spark: SparkSession, input_dir: str, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words).selectExpr(
        "doc.doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def extract_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, input_dir, "pages")
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")
