"""Vectorized byte-pair encoding (BPE) merges over many words stored in one flat symbol array."""

from __future__ import annotations

import numpy as np

from paytally.llm.words import find_sorted

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, built from rows of token ids (left, right, result) ordered by rank."""

    def __init__(self, merges: np.ndarray):
        left, right, self._results = merges.astype(np.int32).reshape(-1, 3).T
        token_rank = np.full(merges.max(initial=0) + 1, -1)
        token_rank[self._results] = np.arange(len(left))
        # This ordering is required to merge all occurrences of a pair at once, not sequentially.
        if (
            np.maximum(token_rank[left], token_rank[right]) >= np.arange(len(left))
        ).any():
            raise ValueError("a merge must come after the merges that make its parts")
        keys = _pair_keys(left, right)
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the token ids and the token count of each word.

        `symbols` holds the concatenated words, whose `lengths` must all be nonzero. In each round,
        every word merges all occurrences of its lowest-ranked pair. Words with no mergeable pair
        are excluded from later rounds, and only pairs adjacent to a merge are looked up again.
        """
        symbols = symbols.astype(np.int32)
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_done = min_ranks == _NO_MERGE
            finished.append((word_ids[is_done], symbols[is_done]))
            keep_mask = ~is_done
            merge_positions = _drop_overlaps(
                np.flatnonzero((ranks == min_ranks) & keep_mask)
            )
            symbols[merge_positions] = self._results[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            ranks[merge_positions] = -1
            symbols = symbols[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks_at(changed, symbols, word_ids)
        word_ids, tokens = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(lengths)
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each position by binary search on pair keys."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        found, indices = find_sorted(
            self._keys, _pair_keys(symbols[positions], symbols[next_pos])
        )
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        ranks[found] = self._ranks[indices]
        ranks[(next_pos == positions) | (word_ids[next_pos] != word_ids[positions])] = (
            _NO_MERGE
        )
        return ranks


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]
