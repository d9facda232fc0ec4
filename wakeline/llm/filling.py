"""Pack one task's documents into fixed-length sequences using only token counts and scores."""

from collections import defaultdict, deque
from collections.abc import Callable

import numpy as np

PIECE_DTYPE = np.dtype(
    [
        *(
            (name, np.int64)
            for name in ("row", "start", "length", "sequence", "offset")
        ),
        ("score", float),
    ]
)


class SequencePacker:
    """Packs documents into sequences of `window` tokens.

    Equal `digests` identify duplicate texts. `score_fn(seed)` scores every document against a seed document.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        digests: np.ndarray,
        score_fn: Callable[[int], np.ndarray],
        window: int,
    ):
        self._tokens = token_counts
        self._digests = digests
        self._scores_for = score_fn
        self._window = window
        self._left = token_counts.copy()
        self._is_spare = np.ones(len(token_counts), dtype=bool)
        self._waiting: deque[list[int]] = deque()
        self._pieces: list[tuple] = []
        self._sequence, self._room = -1, 0

    def fill(self, seed_by_row: np.ndarray) -> np.ndarray:
        """Pack all documents and return the resulting pieces.

        `seed_by_row` holds the row index of each document's seed: its own index for a seed, or -1 if unassigned.
        Each seed is followed by its assigned neighbours in descending score order, then by the highest-scoring
        unassigned documents. A document that overflows is split, and its remainder returns to the unassigned pool.
        Only the last sequence may be partially filled.
        """
        rows_by_seed = defaultdict(list)
        for row in np.flatnonzero(seed_by_row >= 0).tolist():
            rows_by_seed[seed_by_row[row]].append(row)
            self._is_spare[row] = False
        groups = (
            sorted(rows, key=lambda row: row != seed_by_row[row])
            for rows in rows_by_seed.values()
        )
        self._waiting.extend(sorted(groups, key=lambda rows: -self._tokens[rows].sum()))
        while self._waiting or self._is_spare.any():
            seed, *neighbours = (
                self._waiting.popleft()
                if self._waiting
                else [int(self._is_spare.argmax())]
            )
            self._fill_window(seed, neighbours)
        return np.array(self._pieces, PIECE_DTYPE)

    def _fill_window(self, seed: int, neighbours: list[int]) -> None:
        while self._left[seed]:
            self._sequence, self._room = self._sequence + 1, self._window
            self._place(seed, np.nan)
        self._is_spare[neighbours] = True
        scores = self._scores_for(seed)
        # Rank the seed's assigned neighbours first, and duplicates of a text already in the sequence last.
        priorities = scores.copy()
        priorities[neighbours] += scores.max() + 1
        row = seed
        while self._room:
            priorities[self._digests == self._digests[row]] = -1
            while self._waiting and not (self._is_spare & (priorities >= 0)).any():
                # There are more seeds than sequences, so release the smallest pending group to the unassigned pool.
                self._is_spare[self._waiting.pop()] = True
            if not self._is_spare.any():
                return
            row = int(np.where(self._is_spare, priorities, -2).argmax())
            self._place(row, scores[row])

    def _place(self, row: int, score: float) -> None:
        length = min(self._room, self._left[row])
        start = self._tokens[row] - self._left[row]
        self._pieces.append(
            (row, start, length, self._sequence, self._window - self._room, score)
        )
        self._room -= length
        self._left[row] -= length
        self._is_spare[row] = self._left[row] > 0
