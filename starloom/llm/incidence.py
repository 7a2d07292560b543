"""Sparse incidence matrices in compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.words import ranges


@dataclass
class Incidence:
    """Row r holds a one in each of the columns ``columns[first[r]:first[r + 1]]``, which ascend."""

    first: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Incidence:
        """Each row holds the next ``lengths[r]`` columns, as tokens hold the bytes of a text."""
        first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return cls(first, np.arange(first[-1], dtype=np.int32), int(first[-1]))

    def transposed(self) -> Incidence:
        """Columns as rows."""
        rows = np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))
        order = np.argsort(self.columns, kind="stable") if np.any(np.diff(self.columns) < 0) else slice(None)
        counts = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), rows[order], len(self.first) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product's entries (row, column, count), row by row.

        Row r gathers the rows of ``other`` that its own columns name (Gustavson's order), and equal columns are added up.
        """
        lengths = np.diff(other.first)[self.columns]
        gathered = other.columns[ranges(other.first[:-1][self.columns], lengths)]
        rows = np.repeat(np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)), lengths)
        entries = rows * np.int64(other.width) + gathered
        if np.any(np.diff(entries) < 0):
            entries.sort()
        starts = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.zeros(0, np.int64)
        return (*np.divmod(entries[starts], max(other.width, 1)), np.diff(np.append(starts, len(entries))))
