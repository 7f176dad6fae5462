"""Numpy helpers for rows of unequal length stored in one flat array."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Numbering(defaultdict):
    """Numbers each new key 0, 1, 2, ... on first look-up."""

    def __init__(self):
        super().__init__()
        self.default_factory = self.__len__

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and at last where all end."""
    return np.concatenate(([0], np.cumsum(lengths)))


def gather(flat: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The chosen rows of ``flat``, one after another."""
    begin = starts[rows]
    lengths = starts[rows + 1] - begin
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(begin - (ends - lengths), lengths) + np.arange(ends[-1])]


def slices(texts: pa.Array, most_bytes: int = 8 << 20):
    """Cut an array of texts into runs of about so many bytes, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a]
