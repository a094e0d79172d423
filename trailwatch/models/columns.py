"""Bounded tables on the driver, as Arrow columns: Python objects for their values would take many times the memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat_values(column: pa.ChunkedArray) -> np.ndarray:
    """The values of an array column, row after row."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
