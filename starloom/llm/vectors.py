"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) for each length of vector.

    Vectors that are null, empty, or hold null or non-finite components are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, length)
        whole = np.isfinite(matrix).all(axis=1)
        yield rows[whole], matrix[whole]
