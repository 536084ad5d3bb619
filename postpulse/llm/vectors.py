"""Vectors of numbers as they come in Arrow batches."""

from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Entries from here on, in magnitude, count as non-finite: scaled to integers they would not fit.
MAX_ENTRY = 2.0**40


def finite_vectors(
    column: pa.Array, chunk: int = 4096, bound: float = MAX_ENTRY
) -> Iterator[Tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) of a list column's usable vectors, up to ``chunk`` rows of one length at a time.

    Null and empty vectors are left out, and so are those with an entry that
    is null, non-finite, or ``bound`` or more in magnitude.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), chunk):
            part = rows[at:at + chunk]
            matrix = entries[starts[part][:, None] + np.arange(length)]
            fine = (np.abs(matrix) < bound).all(axis=1)
            if fine.any():
                yield part[fine], matrix[fine]
