"""Batch word tokenization and hashing, without a per-word Python loop."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelhouse.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

# Word character classes. All separators are ASCII, so UTF-8 can be split safely at the byte level.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _find_run_offsets(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the concatenated True runs and each text's offsets in runs."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    lengths = np.flatnonzero(mask > continues_run[1:]) + 1 - starts
    return lengths_to_offsets(lengths), np.searchsorted(starts, text_offsets)


def split_words(texts: pa.Array | pa.ChunkedArray, char_class: str) -> TokenizedTexts:
    """Lowercase ASCII letters and extract runs of `char_class` as words. Null text has no words."""
    lowercase_table = bytes(range(256)).lower()
    is_word = bytes(bool(re.match(char_class, chr(byte))) for byte in lowercase_table)
    separators = bytes(byte for byte in range(256) if not is_word[byte])
    data, byte_offsets = unpack_binary(texts)
    word_offsets, text_offsets = _find_run_offsets(
        np.frombuffer(data.tobytes().translate(is_word), bool), byte_offsets
    )
    word_bytes = np.frombuffer(
        data.tobytes().translate(lowercase_table, separators), np.uint8
    )
    encoded = pack_binary(word_bytes, word_offsets).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
