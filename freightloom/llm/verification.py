"""Verify near-duplicate candidates by exact Jaccard similarity, in tiles of bounded size.

Candidates are grouped into *cells* of shingle sets to compare, and each set carries the ``label``
of its known cluster. A cell is split into blocks, and a tile of two or three blocks is compared as
one matrix product. A tile emits one edge per merged label, rather than every matching pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from freightloom.functions.columns import with_columns, named
from freightloom.llm.arrays import run_starts
from freightloom.llm.components import find_local_components
from freightloom.llm.minhash import shingle_sets
from freightloom.llm.runtime import (
    TextGroups,
    join_by_id,
    map_texts,
    settle,
    apply_text_udf,
)
from freightloom.operators.joins import SaltingStrategy, lookup_join

BLOCK_SHINGLES = 1 << 19
# Fixed per-set overhead added to the shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 1024
_WEIGHT_EXPR = f"n_shingles + {_SET_WEIGHT}"
_COLUMNS_PER_PRODUCT = 4096


class SimilarityVerifier:
    """Compares candidates, recomputing their shingle sets from the document ``texts``.

    Candidate rows have the columns ``cell``, ``set_id``, ``doc_id``, ``label`` and ``n_shingles``.
    """

    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        threshold: float,
        block_shingles: int,
        folder: str,
    ):
        self.texts = texts
        self.shingle = partial(shingle_sets, shingle_words=shingle_words)
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.block_shingles = block_shingles
        self.folder = folder

    def likely_links(self, candidates: DataFrame) -> DataFrame:
        """Find edges within each block and to its binary-tree neighbours, in linear time."""
        sizes = candidates.groupBy("cell").agg(
            *named(blocks=self._blocks(f"sum({_WEIGHT_EXPR})"))
        )
        blocked = with_columns(
            self._by_cell(candidates, sizes), block="pmod(set_id, blocks)"
        )
        tile_expr = "explode(array_distinct(array(block, block DIV 2))) AS tile"
        return self._links(blocked.selectExpr("*", tile_expr))

    def all_links(self, candidates: DataFrame) -> DataFrame:
        """Find all edges between different labels within each cell.

        A cell's largest label, which may hold many near-duplicates, is not compared with itself.
        In cells that span several blocks, sets that cannot reach the threshold are pruned.
        """
        candidates = self._without_loners(candidates)
        label_weights = candidates.groupBy("cell", "label").agg(
            *named(weight=f"sum({_WEIGHT_EXPR})")
        )
        sizes = label_weights.groupBy("cell").agg(
            *named(
                largest="max(struct(weight, label)).label",
                major=self._blocks("max(weight)"),
                minor=self._blocks("sum(weight) - max(weight)"),
            )
        )
        block_expr = (
            "if(label = largest, minor + pmod(set_id, major), pmod(set_id, minor))"
        )
        blocked = with_columns(
            self._by_cell(candidates, sizes.filter("minor > 0")), block=block_expr
        )
        other_blocks = "array_remove(sequence(0, if(label = largest, minor, minor + major) - 1), block)"
        tile_expr = "least(block, other) * (minor + major) + greatest(block, other)"
        return self._links(
            with_columns(
                blocked,
                tile=f"explode(transform({other_blocks}, other -> {tile_expr}))",
            )
        )

    def _without_loners(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates in large cells that have too many shingles unique to them.

        Such a set cannot overlap any other enough to reach the threshold, so no edge is lost.
        This avoids comparing documents that only share boilerplate.
        """
        weights = candidates.groupBy("cell").agg(*named(weight=f"sum({_WEIGHT_EXPR})"))
        large_cells = settle(
            weights.filter(f"weight > {self.block_shingles}").select("cell"),
            self.folder,
        )
        if large_cells.isEmpty():
            return candidates
        cell_docs = settle(
            self._by_cell(candidates, large_cells).select("cell", "doc_id"), self.folder
        )
        shingles = explode(apply_text_udf("text", self.shingle, "array<long>")).alias(
            "shingle"
        )
        doc_frequencies = (
            join_by_id(self.texts, cell_docs, "inner")
            .select("cell", "doc_id", shingles)
            .groupBy("cell", "shingle")
            .agg(*named(doc_id="min(doc_id)", holders="count(*)"))
        )
        unshared_counts = (
            doc_frequencies.filter("holders = 1").groupBy("cell", "doc_id").count()
        )
        # Don't prune ids with several texts: their unshared shingles may come from different sets.
        unique_ids = self.texts.groupBy("doc_id").count().filter("count = 1")
        joined = lookup_join(
            candidates,
            unshared_counts.join(unique_ids, "doc_id", "left_semi"),
            ["cell", "doc_id"],
        )
        num, denom = self.threshold.as_integer_ratio()
        eligible = joined.filter(
            f"{denom} * zeroifnull(count) <= {denom - num} * n_shingles"
        )
        return settle(eligible.drop("count"), self.folder)

    def _blocks(self, weight_expr: str) -> str:
        return f"ceil(({weight_expr}) / {self.block_shingles})"

    def _by_cell(self, candidates: DataFrame, cells: DataFrame) -> DataFrame:
        return lookup_join(
            candidates,
            cells,
            ["cell"],
            "inner",
            spread=SaltingStrategy(candidates, "set_id"),
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        threshold = self.threshold
        shingle_fn = self.shingle

        def iter_candidates(groups: TextGroups) -> Iterator[tuple]:
            for rows, texts in groups:
                columns = (rows[name].to_pylist() for name in ("cell", "tile", "label"))
                yield from zip(*columns, shingle_fn(texts))

        def compare_tiles(groups: TextGroups) -> Iterator[pa.RecordBatch]:
            edges = set()
            for _, tile in groupby(
                iter_candidates(groups), key=lambda candidate: candidate[:2]
            ):
                *_, labels, sets = zip(*tile)
                edges.update(_merge_labels(np.array(labels), sets, threshold))
            endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": endpoints[:, 0], "other": endpoints[:, 1]})

        assignments = settle(
            tiled.select("cell", "tile", "doc_id", "label"), self.folder
        )
        tiles = join_by_id(self.texts, assignments, "inner").repartition("cell", "tile")
        sorted_tiles = tiles.sortWithinPartitions("cell", "tile")
        return map_texts(sorted_tiles, compare_tiles, "doc_id long, other long")


def _merge_labels(
    labels: np.ndarray, sets: tuple[np.ndarray, ...], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Return an edge from each merged label to the smallest label in its connected component."""
    if (labels == labels[0]).all():
        return iter(())
    sizes = np.array([len(shingles) for shingles in sets])
    num, denom = threshold.as_integer_ratio()
    # Rearranged Jaccard test: intersection / (size_a + size_b - intersection) >= num / denom.
    is_similar = count_intersections(sets) * (denom + num) >= np.add.outer(
        num * sizes, num * sizes
    )
    min_labels = find_local_components(
        is_similar | np.equal.outer(labels, labels), labels
    )
    is_merged = min_labels < labels
    return zip(labels[is_merged].tolist(), min_labels[is_merged].tolist())


def count_intersections(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute intersection sizes between different sets using incidence matrix products."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    freqs = np.diff(run_starts(elements[order]), append=len(elements))
    is_shared = freqs > 1
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[
        order[is_shared.repeat(freqs)]
    ]
    n_shared = is_shared.sum()
    columns = np.repeat(np.arange(n_shared), freqs[is_shared])

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_shared, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
