"""Embeddings as whole numbers, so that sums, distances and scores are exact."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Floats hold whole numbers exactly up to 2**53; this leaves room to multiply by percentages.
EXACT = 2**46


def is_usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def whole_numbers(vectors: pa.Array, size: int, scale: int = 256) -> np.ndarray:
    """A row ``floor(scale * x)`` for each vector of usable ones.

    Raises ValueError if squared distances between such vectors could be inexact.
    """
    flat = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.floor(flat * scale).reshape(-1, size)
    if size * (2 * np.abs(out).max(initial=0)) ** 2 >= EXACT:
        raise ValueError("vector components are too large for exact distances")
    return out
