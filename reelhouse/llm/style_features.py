"""Extract text style features from character classes, word lengths and word repetition."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.arrays import owners, run_start_mask, unpack_binary
from reelhouse.llm.words import NON_SPACE, split_words

# A byte belongs to the first class that matches it.
BYTE_CLASSES = (
    r"[a-z\x80-\xFF]",
    r"[A-Z]",
    r"[0-9]",
    r"\n",
    r"[ \t\r]",
    r"[.,;:]",
    r"[!?]",
    r"""['"()-]""",
    r"[|/\\<>{}\[\]=_]",
    r".",
)
# Bin edges for word length, in bytes. Each edge starts a new bin.
WORD_LENGTHS = (2, 4, 7, 11, 21)
# Lags, in words, at which to check for a repeated word.
REPEAT_DISTANCES = (1, 2)

FEATURE_COUNT = len(BYTE_CLASSES) + len(WORD_LENGTHS) + 1 + len(REPEAT_DISTANCES) + 3


def _count_by_row_and_class(
    row_ids: np.ndarray, class_ids: np.ndarray, n_rows: int, n_classes: int
) -> np.ndarray:
    return np.bincount(
        row_ids * n_classes + class_ids, minlength=n_rows * n_classes
    ).reshape(n_rows, n_classes)


def style_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: square roots of proportions, and a log word count.

    The square root stabilises the variance of small proportions.
    """
    n_rows = len(texts)
    class_regex = re.compile("|".join(f"({pattern})" for pattern in BYTE_CLASSES))
    byte_to_class = np.uint8(
        [class_regex.match(chr(byte)).lastindex - 1 for byte in range(256)]
    )
    data, offsets = unpack_binary(texts)
    byte_features = _count_by_row_and_class(
        owners(offsets), byte_to_class[data], n_rows, len(BYTE_CLASSES)
    )

    words = split_words(texts, NON_SPACE)
    row_ids = owners(words.bounds)
    length_class = np.digitize(
        pc.binary_length(words.vocabulary).to_numpy(), WORD_LENGTHS
    )
    word_features = [
        _count_by_row_and_class(
            row_ids, length_class[words.codes], n_rows, len(WORD_LENGTHS) + 1
        )
    ]
    row_word_keys = row_ids << 32 | words.codes
    for distance in REPEAT_DISTANCES:
        is_repeat = row_word_keys[distance:] == row_word_keys[:-distance]
        word_features.append(
            np.bincount(row_ids[distance:][is_repeat], minlength=n_rows)
        )
    row_word_keys.sort()
    (run_starts,) = np.nonzero(run_start_mask(row_word_keys))
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(
        max_repeats,
        row_ids[run_starts],
        np.diff(run_starts, append=len(row_word_keys)) - 1,
    )
    word_features += [
        words.counts - np.bincount(row_ids[run_starts], minlength=n_rows),
        max_repeats,
    ]

    proportions = (
        byte_features / np.maximum(np.diff(offsets), 1)[:, None],
        np.column_stack(word_features) / np.maximum(words.counts, 1)[:, None],
    )
    return np.column_stack(
        [*map(np.sqrt, proportions), np.log1p(words.counts) / 10]
    ).astype(np.float32)
