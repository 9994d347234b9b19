"""Embedding vectors in whole numbers, for sums and products without rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_entries(vector: str, scale: int = 256) -> Column:
    """floor(scale * entry) of every entry, as an array of longs.

    Null if the vector is null or empty, or holds an entry that is null or not finite.
    """
    entries = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(entries) > 0), F.transform(entries, lambda x: F.floor(x * scale)))


def entries_of_all(df: DataFrame, vector: str) -> int:
    """The number of entries every vector has (0 for an empty table); fails if they differ."""
    least, most = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} entries; all must have the same number")
    return least or 0


def matrix(vectors: pd.Series) -> np.ndarray:
    """A batch of equally long vectors as the rows of one matrix."""
    return np.stack(vectors.to_numpy())
