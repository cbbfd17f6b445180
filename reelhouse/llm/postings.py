"""Positional posting lists for one index segment, with phrase search by list intersection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelhouse.llm.arrays import owners, concat_ranges, run_start_mask, slice_by_size

# Number of candidate positions checked per batch.
_CANDIDATE_BATCH_SIZE = 1 << 20
_SENTINEL_POSITION = (1 << 32) - 1


@dataclass(frozen=True)
class Postings:
    """Term `t` occurs at `positions[bounds[t]:bounds[t + 1]]`, in ascending order."""

    positions: np.ndarray
    bounds: np.ndarray
    _keys: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray, bounds: np.ndarray) -> Postings:
        keys = np.append(owners(bounds) << 32 | positions, np.iinfo(np.int64).max)
        return cls(positions.astype(np.int64), bounds, keys)

    def next_at(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or the sentinel if none."""
        next_keys = self._keys[
            self._keys.searchsorted(
                term_ids << 32 | np.minimum(min_positions, _SENTINEL_POSITION)
            )
        ]
        return np.where(
            next_keys >> 32 == term_ids,
            next_keys & _SENTINEL_POSITION,
            _SENTINEL_POSITION,
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield all matches in batches of (phrase index, first position, last position).

        Each row of `phrases` matches from an occurrence of its first term if the other terms follow
        in order with at most `slop` extra words in total. The earliest end position is reported.
        """
        frequencies = np.diff(self.bounds)[phrases]
        rarest_first = np.argsort(frequencies, axis=1)
        for batch_slice in slice_by_size(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            yield self._intersect(
                phrases[batch_slice], rarest_first[batch_slice], slop
            ) + [batch_slice.start, 0, 0]

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> np.ndarray:
        # Derive candidate starts from the rarest term's postings, shifted by its phrase offset.
        offsets = rarest_first[:, 0]
        rarest_terms = phrases[np.arange(len(phrases)), offsets]
        counts = self.bounds[rarest_terms + 1] - self.bounds[rarest_terms]
        phrase_idx = np.repeat(np.arange(len(phrases)), counts)
        latest_starts = (
            self.positions[concat_ranges(self.bounds[rarest_terms], counts)]
            - offsets[phrase_idx]
        )
        starts = latest_starts[:, None] - np.arange(slop + 1)
        candidates = np.sort((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx, start = np.divmod(candidates[run_start_mask(candidates)], 1 << 32)

        for offsets in rarest_first.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                self.next_at(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        first_pos = last_pos = self.next_at(phrases[phrase_idx, 0], start)
        for term_ids in phrases.T[1:]:
            last_pos = self.next_at(term_ids[phrase_idx], last_pos + 1)
        is_match = (first_pos == start) & (last_pos - start < phrases.shape[1] + slop)
        return np.stack([phrase_idx, start, last_pos], axis=1)[is_match]


def merge_spans(groups: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Merge overlapping half-open spans per group and return sorted (groups, starts, ends)."""
    order = np.lexsort((starts, groups))
    start_keys, end_keys = (
        groups[order] << 32 | positions[order] for positions in (starts, ends)
    )
    running_max_end = np.maximum.accumulate(end_keys)
    is_new_span = np.ones(len(start_keys), bool)
    is_new_span[1:] = start_keys[1:] >= running_max_end[:-1]
    merged_keys = start_keys[is_new_span]
    return (
        merged_keys >> 32,
        merged_keys & _SENTINEL_POSITION,
        running_max_end[np.roll(is_new_span, -1)] & _SENTINEL_POSITION,
    )
