"""Vectorised byte-pair encoding (BPE) merges for batches of short words."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pandas as pd

# The cost is quadratic in word length, so a heap-based merge is better for longer words.
MAX_WORD_LENGTH = 40

_NO_MERGE = 2**32 - 1


class MergeRules:
    """BPE rules (rank, left, right, merged) on token ids. Equal ranks produce the same token."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]) -> None:
        ranks, left, right, merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 20 | right)
        if not self._pairs.is_unique or right.max(initial=0) >= 2**20:
            raise ValueError(
                "expected one rule for a pair, and fewer than 2**20 tokens"
            )
        # get_indexer returns -1 for a missing pair, which selects the trailing _NO_MERGE sentinel.
        self._rank_at = np.append(ranks, _NO_MERGE).astype(np.uint32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Merge the words at offsets `starts` in `symbols` in place, and return their new sizes.

        Words of equal size are batched as rows of a table. Each row merges its lowest-ranked pair
        (leftmost on ties) and moves to the table for the next smaller size. A row is finished
        when it has no mergeable pairs.
        """
        new_sizes = sizes.copy()
        word_ids = np.empty(0, np.int64)
        table = np.empty(0, symbols.dtype)
        ranks = np.empty(0, np.uint32)
        for size in range(sizes.max(initial=0), 0, -1):
            new_word_ids = np.flatnonzero(sizes == size)
            rows = symbols[(starts[new_word_ids, None] + np.arange(size)).ravel()]
            word_ids = np.append(word_ids, new_word_ids)
            table = np.append(table, rows)
            ranks = np.append(ranks, self._ranks(rows, np.roll(rows, -1)))
            ranks[size - 1 :: size] = _NO_MERGE

            best_cols = ranks.reshape(-1, size).argmin(axis=1)
            positions = size * np.arange(len(word_ids)) + best_cols
            best = ranks[positions]
            done = np.flatnonzero(best == _NO_MERGE)
            active = np.flatnonzero(best != _NO_MERGE)
            symbols[starts[word_ids[done], None] + np.arange(size)] = table.reshape(
                -1, size
            )[done]
            new_sizes[word_ids[done]] = size

            keep_mask = np.repeat(best != _NO_MERGE, size)
            keep_mask[positions[active] + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            word_ids = word_ids[active]
            table = table[keep_indices]
            ranks = ranks[keep_indices]
            positions = (size - 1) * np.arange(len(word_ids)) + best_cols[active]
            table[positions] = merged = self._merged[best[active]]
            ranks[positions - 1] = self._ranks(table[positions - 1], merged)
            ranks[positions] = self._ranks(
                merged, table.take(positions + 1, mode="clip")
            )
        return new_sizes

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_at[
            self._pairs.get_indexer(left.astype(np.int64) << 20 | right)
        ]


def flatten_token_ids(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    overrides: Mapping[int, Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return contiguous token ids and word bounds, replacing the ids of words in `overrides`."""
    indices = list(overrides)
    starts = starts.copy()
    sizes = sizes.copy()
    sizes[indices] = [*map(len, overrides.values())]
    starts[indices] = len(ids) + np.cumsum(sizes[indices]) - sizes[indices]
    ids = np.append(
        ids, np.fromiter(chain.from_iterable(overrides.values()), ids.dtype)
    )
    bounds = np.append(0, np.cumsum(sizes))
    return ids[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds
