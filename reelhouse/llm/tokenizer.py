"""Batch text encoding with a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_size,
    unpack_binary,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each task clears its cache of encoded segments once it exceeds this size.
CACHE_BYTES = 48 << 20
# Limit the input per call, since `tokenizers` uses about 100 bytes per token while encoding.
_ENCODE_CALL_BYTES = 8 << 10


def _build_safe_split_table(definition: dict) -> np.ndarray | None:
    """Build a lookup table of byte pairs where text can be split without changing its tokens.

    Returns None unless the tokenizer is plain byte-level BPE, whose pre-tokenizer regex always
    splits before whitespace after a visible character, and before punctuation after a letter.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["content"].isascii() for token in added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_plain_bpe:
        return None
    letters = string.ascii_letters.encode()
    punctuation = string.punctuation.encode()
    safe_splits = np.zeros((256, 256), bool)
    safe_splits[
        np.ix_([*letters, *punctuation, *string.digits.encode()], [*b" \t\r\n"])
    ] = True
    safe_splits[np.ix_([*letters], [*punctuation])] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            safe_splits[pair] = False
    return safe_splits


@dataclass(frozen=True, eq=False)
class TokenizerFile:
    """A tokenizer definition, serialized with the tasks so that only the driver needs the file."""

    definition: str
    id_count: int
    cuts: np.ndarray | None

    @classmethod
    def load(cls, path: str | None = None) -> TokenizerFile:
        """Load a tokenizer file, defaulting to the byte-level tokenizer in `TOKENIZER_DIR`.

        Any truncation or padding configured in the file is disabled.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        tokenizer = Tokenizer.from_str(file.read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        id_count = max(tokenizer.get_vocab().values()) + 1
        return cls(
            definition, id_count, _build_safe_split_table(json.loads(definition))
        )


class Encoder:
    """Per-task encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    When the tokenizer supports it, texts are split into word-like segments and each distinct
    segment is encoded once and cached, which is several times faster than encoding each occurrence.
    """

    def __init__(self, file: TokenizerFile, memo_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._cuts = file.cuts
        self._memo_bytes = memo_bytes
        # Byte-level token strings have one character per byte.
        tokens = map(self._tokenizer.id_to_token, range(file.id_count))
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._cuts is None:
            encoded = [self._call(text or "") for text in texts.to_pylist()]
            return _concat_token_ids(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pack_binary(data, segment_offsets).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)[segments.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[1:][cache_indices] - starts
        ids = self._ids[concat_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _call(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._bounds = _concat_token_ids([]), lengths_to_offsets([])

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._memo_bytes
        ):
            self._forget()
        # Build the hash table on the segments, the smaller side, and probe it with the cache.
        matches = pc.index_in(self._pieces, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = segments.filter(is_miss)
        cache_indices[is_miss] = len(self._pieces) + np.arange(len(misses))

        sizes = pc.binary_length(misses).to_numpy()
        words = misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        batch_slices = slice_by_size(sizes, _ENCODE_CALL_BYTES)
        ids = _concat_token_ids(
            [self._call(words[batch].tolist()) for batch in batch_slices]
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), np.cumsum(sizes)
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + end_offsets])
        self._ids = _concat_token_ids([self._ids, ids])
        return cache_indices


def _concat_token_ids(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *arrays])
