"""Split a group of texts into words and hash them without allocating a Python object per word."""

from collections.abc import Iterator

import numpy as np
import xxhash

from freightloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_byte_view,
    sizes_to_offsets,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_SPACE, _TAB, _RETURN = b" \t\r"
# Longer words are rare enough to be hashed individually.
_LONG_WORD = 32


def build_normalization_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


_WHITE_SPACE_TABLE = build_normalization_table(WHITE_SPACE, lower_case=False)


class Words:
    """The flattened words of a group of texts. Text ``i`` has words ``bounds[i]:bounds[i+1]``.

    ``starts`` and ``ends`` are offsets into ``data``: the normalized texts, each prefixed with a
    space. As a fast path, translation is skipped when the table only normalizes whitespace.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8])
        if table == _WHITE_SPACE_TABLE:
            byte_values = np.frombuffer(self.data, np.uint8)
            in_word = (byte_values != _SPACE) & (byte_values - _TAB > _RETURN - _TAB)
        else:
            self.data = self.data.translate(table)
            in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def phrase(self, first: int, count: int) -> bytes:
        """Return ``count`` consecutive words starting at ``first``, joined by single spaces."""
        span = self.data[self.starts[first] : self.ends[first + count - 1]]
        return b" ".join(span.split())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            chunks = windows[self.starts[pending] + offset] & LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def iter_ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, ngram_hashes)`` for n from 1 to ``max_n``, indexed by starting word.

    N-grams can cross text boundaries; the caller must filter those out.
    """
    ngram_hashes = word_hashes
    yield 1, ngram_hashes
    for n in range(2, max_n + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[n - 1 :]
        yield n, ngram_hashes
