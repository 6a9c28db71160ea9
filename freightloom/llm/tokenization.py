"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from array import array
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from freightloom.llm.arrays import to_binary_array, sizes_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_DTYPE = np.dtype("<u4")
# Larger groups of texts have a lower proportion of distinct words.
GROUP_BYTES = 1 << 22
REMEMBERED_BYTES = 32 << 20
_WORDS_PER_TEXT = 200
# The tokenizer holds well over 100 bytes per token until a call returns.
_TEXTS_PER_CALL = 32

# Configuration of tokenizers that lowercase, drop whitespace and add an end-of-word suffix.
_WORD_END = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer parallelism is off by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def documents(
        self, texts: list[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._tokenize([text.decode(errors="replace") for text in texts])

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, TOKEN_DTYPE), np.array(offsets)


class CachedWordEncoder(Encoder):
    """Caches token ids per word, for tokenizers that encode each word independently.

    The output matches ``Encoder``. Most words in a corpus are repeats, so only a small fraction
    of the text reaches the tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = self._ids = pa.array([], pa.binary())

    @staticmethod
    def suits(config: dict) -> bool:
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix") == _WORD_END
            and not config["model"].get("dropout")
            and {token["content"] for token in config["added_tokens"]}
            <= _WORD_SPECIAL_TOKENS
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocab.values()) + 1, bool)
        mask[
            [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
        ] = True
        return mask

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        byte_offsets = np.frombuffer(encoded.buffers()[1], np.int32, len(encoded) + 1)
        offsets = byte_offsets[offsets].astype(np.int64) // TOKEN_DTYPE.itemsize
        return np.frombuffer(encoded.buffers()[2], TOKEN_DTYPE, offsets[-1]), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, using the cache where possible."""
        # Frequent words tend to be cached early, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        hits = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        new_ids = self._encode_new(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        # Words never contain a newline, so they can be joined and decoded in one call.
        lines = b"\n".join([*words.to_numpy(zero_copy_only=False), b""])
        decoded = lines.decode(errors="replace").split("\n")[:-1]
        is_alpha = np.array(
            [word[1:].isalpha() and word[0] == " " for word in decoded], bool
        )
        alpha_ids = self._together(list(compress(decoded, is_alpha.tolist())))
        other_ids = self._apart(list(compress(decoded, (~is_alpha).tolist())))
        positions = np.where(
            is_alpha, is_alpha.cumsum(), len(alpha_ids) + (~is_alpha).cumsum()
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(positions - 1)

    def _apart(self, words: list[str]) -> pa.Array:
        return to_binary_array(*self._tokenize(words))

    def _together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words in concatenated batches, then split on end-of-word tokens."""
        batch_starts = range(0, len(words), _WORDS_PER_TEXT)
        ids, _ = self._tokenize(
            ["".join(words[start : start + _WORDS_PER_TEXT]) for start in batch_starts]
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        # Lowercasing can split a word (e.g. at a dotted capital I); if so, encode word by word.
        return (
            to_binary_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._apart(words)
        )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries; return the words and per-text word offsets.

    To reduce the number of distinct words, a comma or period is split from a preceding ASCII
    letter, and a leading capital is lowercased unless a combining mark could follow.
    """
    data = np.frombuffer(
        bytearray(b" ".join([b"", *texts, b" "]).replace(b"\n", b" ")), np.uint8
    )
    size = len(data) - 2
    is_word_start = data[:size] == ord(" ")
    spaces = np.flatnonzero(is_word_start)
    initials = data[spaces + 1]
    capitals = spaces[(initials >= ord("A")) & (initials <= ord("Z"))] + 1
    data[capitals[data[capitals + 1] < 0x80]] |= 0x20
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_bytes = data[punctuation - 1] | 0x20
    is_word_start[punctuation[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]] = (
        True
    )
    byte_offsets = np.append(np.flatnonzero(is_word_start), size)
    text_offsets = np.searchsorted(
        byte_offsets, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return to_binary_array(data, byte_offsets), text_offsets


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an encoder for a local vocabulary file, by default one in ``$TOKENIZER_DIR``.

    Each worker reuses the encoder and its word cache across the tasks of a job.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a vocabulary file, or set TOKENIZER_DIR to the folder that has it"
        )
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    definition = path.read_text(encoding="utf-8")
    encoder_cls = (
        CachedWordEncoder
        if CachedWordEncoder.suits(json.loads(definition))
        else Encoder
    )
    return spark.sparkContext.broadcast(encoder_cls(definition))
