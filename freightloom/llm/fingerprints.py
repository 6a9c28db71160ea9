"""FracMinHash sketches: all of a text's shingle hashes below a fixed fraction of the hash range.

Sketch size scales with text length. Unlike a fixed-size signature, a sketch can therefore estimate
the containment of a short document in a very long one, and the union of sketches is the sketch of
the union. Based on Irber et al., "Lightweight compositional analysis of metagenomes with
FracMinHash" (2022).

Uses only built-in Spark SQL functions; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from freightloom.functions.text import lower
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import materialize

DEFAULT_SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5
_HASH_RANGE = 1 << 63
_HEX_DIGITS = 16


def sketch(
    text_col: str,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct, downsampled word shingle hashes of the lowercased text.

    A text shorter than ``shingle_words`` forms a single shingle. Null or blank text yields an
    empty sketch, as may a text without many more than ``1 / fraction`` shingles.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda first: shiftrightunsigned(
                xxhash64(F.slice(words, first, shingle_words)), 1
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    # Bind the words to a lambda argument so the text is tokenized once, not once per shingle.
    hashes = transform(array(_words(text_col)), hash_shingles)[0]
    return sort_array(array_distinct(downsample(hashes, fraction)))


def fingerprint(
    text_col: str,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return a fingerprint for ``likeness``: the sketch, or one hash of all words if it is empty.

    The fallback hash is negative, so it cannot collide with a shingle hash. Use plain sketches for
    merging and containment.
    """
    fallback = array(xxhash64(_words(text_col)).bitwiseOR(lit(-_HASH_RANGE)))
    sketches = array(sketch(text_col, fraction, shingle_words))
    return transform(
        sketches, lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback)
    )[0]


def _words(text_col: str) -> Column:
    return array_remove(split(expr(lower(text_col)), r"\s+"), "")


def downsample(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller fraction. Sketches are comparable only at equal fractions."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return F.filter(hashes, lambda value: value <= int(fraction * _HASH_RANGE) - 1)


def merge(first: Column | str, second: Column | str) -> Column:
    """Return the union of two sketches."""
    return sort_array(array_union(first, second))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the overlap coefficient: containment of the smaller fingerprint or sketch in the larger.

    If a text retains no hashes, its fingerprint matches only texts with the same words. Its empty
    sketch carries no information and matches nothing.
    """
    min_size = least(size(first), size(second))
    return size(array_intersect(first, second)) / greatest(min_size, lit(1))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(
        transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def merge_sketches(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``sketch`` column over groups of any size, into one row per group and ``shingle``."""
    return sketches_df.select(*by, explode("sketch").alias("shingle")).distinct()


def estimate_corpus_containment(
    docs: DataFrame,
    corpus: DataFrame,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Estimate, for each ``doc_id``, the fraction of its shingles that occur anywhere in a corpus.

    Returns ``n_hashes`` (the sample size of the estimate) and ``containment``, which is null when
    ``n_hashes`` is 0. Rows with the same ``doc_id``, including null, are treated as one document.
    """
    sketch_col = sketch("text", fraction, shingle_words).alias("sketch")
    corpus_hashes_df = merge_sketches(corpus.select(sketch_col)).withColumn(
        "known", lit(True)
    )
    doc_hashes_df = materialize(
        docs.select("doc_id", explode_outer(sketch_col).alias("shingle")).distinct()
    )
    joined_df = lookup_join(
        doc_hashes_df,
        materialize(corpus_hashes_df),
        ["shingle"],
        spread=SaltingStrategy(doc_hashes_df, "doc_id"),
    )
    return joined_df.groupBy("doc_id").agg(
        count("shingle").alias("n_hashes"),
        try_divide(count("known"), count("shingle")).alias("containment"),
    )
