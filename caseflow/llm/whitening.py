"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved
from caseflow.llm.vectors import entries_of_all, matrix

BLOCK_SCHEMA = "n_rows long, kind string, data binary"


@dataclass
class Whitening:
    """Components of the covariance of a list of vectors, by falling variance."""

    n: int  # vectors in the list
    sums: np.ndarray  # their sum in each dimension, exact
    components: np.ndarray  # one unit vector in each row
    variances: np.ndarray  # of the components
    total_variance: float
    identity_error: float  # largest entry of the whitened list's covariance minus the identity


def packed(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as blocks of bytes, in the narrowest integers that hold them, written once."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch[column])
                kind = next(k for k in ("i2", "i4", "i8") if np.iinfo(k).min <= rows.min() and rows.max() <= np.iinfo(k).max)
                yield pd.DataFrame({"n_rows": [len(rows)], "kind": [kind], "data": [rows.astype(kind).tobytes()]})

    return saved(vectors.select(column).mapInPandas(pack, BLOCK_SCHEMA), "vector_blocks")


def sum_over_blocks(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``of_block`` gives for each block; only the sum reaches Spark's driver."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for n_rows, stored, data in zip(batch["n_rows"], batch["kind"], batch["data"]):
                found = of_block(np.frombuffer(data, stored).reshape(n_rows, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"sums": [total]})

    parts = blocks.mapInPandas(partial, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    return np.array([value for _, value in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


def _apart_from(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of a vector at right angles to an orthonormal basis; twice, against rounding."""
    for _ in range(2):
        for known in basis:
            vector = vector - (known @ vector) * known
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Singular values (falling) and right singular vectors (rows) of a distributed matrix X.

    ``product(q)`` returns Xᵀ(Xq). Each step extends X V = U B by one column, with B upper
    bidiagonal. A left vector u = Xq has an entry for each row of X and is never gathered:
    its q and Xᵀu, of ``size`` entries each, stand for it. They give its products with
    earlier left vectors, so both bases are fully reorthogonalised. If X maps a start
    vector's reach into itself, a new start at right angles to it goes on.
    """
    random = np.random.default_rng(seed)
    right, sources, images, diagonal, above = [], [], [], [], []
    new = lambda: (v := _apart_from(random.standard_normal(size), right)) / np.linalg.norm(v)
    v, link = new(), 0.0
    for _ in range(min(steps, size)):
        right.append(v)
        q = v - link * sources[-1] if sources else v
        for _ in range(2):
            for source, image in zip(sources, images):
                q = q - (image @ q) * source
        image = product(q)
        length = float(max(q @ image, 0.0)) ** 0.5  # of Xq
        largest = max(diagonal + above + [length])
        if length <= 1e-12 * largest or not largest:
            length, q, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            q, image = q / length, image / length
        sources.append(q)
        images.append(image)
        diagonal.append(length)
        if len(right) == size:
            break
        rest = _apart_from(image - length * v, right)
        link = float(np.linalg.norm(rest))
        if link <= 1e-12 * largest or not largest:
            link, v = 0.0, new()
        else:
            v = rest / link
        above.append(link)
    small = np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1)
    _, values, turned = np.linalg.svd(small)
    return values, turned @ np.array(right)


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 4, steps: int | None = None) -> Whitening | None:
    """Mean and leading components of the distinct vectors in ``column`` (arrays of longs).

    The distinct vectors are packed and written once. Each step reads them once: a task
    multiplies its centred rows by one vector and the result by the rows again. ``steps``
    defaults to the number of dimensions, which gives every component to double precision;
    fewer steps suit long vectors whose leading variances stand out. Components without
    variance are left out, so there can be fewer than asked for. None for an empty table.
    """
    size = entries_of_all(vectors, column)
    if not size:
        return None
    blocks = packed(vectors.select(column).distinct(), column)
    counted = sum_over_blocks(blocks, lambda x: np.append(x.sum(axis=0, dtype="i8"), len(x)), "long")
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n

    def product(q: np.ndarray) -> np.ndarray:
        def there_and_back(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred @ q) @ centred

        return sum_over_blocks(blocks, there_and_back)

    total = float(sum_over_blocks(blocks, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    values, rows = bidiagonalise(product, size, steps or size)
    found = np.flatnonzero(values > 1e-9 * max(values.max(), 1e-300))[:components]
    model = Whitening(n, sums, rows[found], values[found] ** 2 / n, total, 0.0)
    if len(found):
        model.identity_error = _identity_error(blocks, model)
    return model


def _identity_error(blocks: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened blocks is from the identity, in its worst entry."""
    count = len(model.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = whitened_rows(x, model)
        return np.concatenate((y.sum(axis=0), (y.T @ y).ravel()))

    sums = sum_over_blocks(blocks, moments) / model.n
    mean, squares = sums[:count], sums[count:].reshape(count, count)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(count)).max(initial=0.0))


def whitened_rows(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred rows projected on each component, in units of its standard deviation."""
    return (x - model.sums / model.n) @ model.components.T / np.sqrt(model.variances)


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """The exact sum over dimensions of (n * entry - sum)² for each row; None beyond 64 bits."""
    most = model.n * int(np.abs(x).max()) + int(np.abs(model.sums).max())
    if most * most * x.shape[1] < 2**63:
        return ((model.n * x - model.sums) ** 2).sum(axis=1).tolist()
    sums = [int(s) for s in model.sums]
    exact = [sum((model.n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    return [d if d < 2**63 else None for d in exact]


def whiten(column: str, model: Whitening) -> Column:
    """A vector's ``deviation`` (long, as in ``squared_deviations``) and its ``whitened`` entries."""

    @F.pandas_udf("deviation long, whitened array<double>")
    def both(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": pd.Series(dtype="Int64"), "whitened": pd.Series(dtype=object)})
        x = matrix(vectors)
        return pd.DataFrame({"deviation": pd.array(squared_deviations(x, model), "Int64"), "whitened": list(whitened_rows(x, model))})

    return both(column)
