"""A toxicity classifier that does not hold the mention of a group against a text.

A sparse logistic regression over the words of labelled texts. For each training text that
mentions a group of people, the mention is swapped for each other group of its kind, and
the fit is penalised by how much the score changes. A group that is often the target of
abuse, so that its name appears mostly in toxic texts, thus gets no weight of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import free_name, text_of

#: Names of groups of people, by kind and language; within a kind any may take another's place.
IDENTITY_TERMS = [
    "women men girls boys woman man girl boy",
    "muslims christians jews hindus buddhists atheists muslim christian jewish hindu buddhist atheist",
    "black white asian latino african european arab indian",
    "gay straight lesbian bisexual heterosexual transgender",
    "immigrants refugees foreigners natives locals immigrant refugee foreigner",
    "disabled deaf blind autistic old young",
    "frauen männer mädchen jungen frau mann",
    "muslime christen juden hindus atheisten",
    "einwanderer flüchtlinge ausländer einheimische",
    "mujeres hombres niñas niños mujer hombre",
    "musulmanes cristianos judíos ateos",
    "inmigrantes refugiados extranjeros",
    "femmes hommes filles garçons femme homme",
    "musulmans chrétiens juifs athées",
    "immigrés réfugiés étrangers",
]

_NAMES = {term for kind in IDENTITY_TERMS for term in kind.split()}

_WORD = re.compile(r"[^\W_]+")


#: Beginnings of words that are features too, so that an insult counts in all its forms.
STEM_LETTERS = (4, 5)


def word_features(text: str) -> set[int]:
    """The distinct words of a text and their stems, lower-cased, as signed 64-bit hashes.

    Names of groups have no stems, which a swap would leave behind.
    """
    words = set(_WORD.findall(text.lower()))
    stems = {word[:n] + "-" for n in STEM_LETTERS for word in words - _NAMES if len(word) > n}
    return set(map(feature, words | stems))


def feature(word: str) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


@dataclass
class ToxicityModel:
    """Weights of words by feature, and the constant of the logistic function."""

    weights: dict[int, float]
    constant: float

    def score(self, text: str) -> float:
        """Between 0 and 1; higher if the text is more likely toxic."""
        found = sum(self.weights[f] for f in word_features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(found + self.constant, -30, 30))))


def fit(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    sparsity: float = 1e-4,
    fairness: float = 1.0,
    least_texts: int = 3,
    steps: int = 200,
) -> ToxicityModel:
    """Fit to texts, each the array of its distinct features, and their labels 0 or 1.

    ``sparsity`` is the L1 penalty of weights and ``fairness`` that of squared changes of
    the score when a group is swapped. Words of fewer than ``least_texts`` texts count only
    if they name a group. Without both labels among the texts, every score is their share.
    """
    share = float(np.clip(np.mean(toxic), 1e-3, 1 - 1e-3)) if len(toxic) else 0.5
    model = ToxicityModel({}, float(np.log(share / (1 - share))))
    if not 0 < np.sum(toxic) < len(toxic):
        return model
    kinds = [np.array(sorted({feature(term) for term in kind.split()})) for kind in IDENTITY_TERMS]
    every = np.concatenate(texts)
    names, counts = np.unique(every, return_counts=True)
    names = np.union1d(names[counts >= least_texts], np.concatenate(kinds))
    columns = np.searchsorted(names, every)
    np.minimum(columns, len(names) - 1, out=columns)
    known = names[columns] == every
    del every  # the largest arrays decide how much memory the driver needs
    columns = columns[known]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[known]
    mentions = np.bincount(columns, minlength=len(names)) / len(texts)
    members = [np.searchsorted(names, kind) for kind in kinds]

    # proximal gradient descent with momentum; each word has a step for its own curvature
    weights = ahead = np.zeros(len(names))
    constant, pace = model.constant, 1.0
    length = np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
    curvature = np.bincount(columns, length[rows].clip(max=50), minlength=len(names)) / len(texts) / 4 + 1e-6
    for kind in members:
        curvature[kind] += 4 * fairness * (mentions[kind] + mentions[kind].sum())
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, ahead[columns], minlength=len(texts)) + constant, -30, 30))) - toxic
        slope = np.bincount(columns, error[rows], minlength=len(names)) / len(texts)
        for kind in members:  # mean squared change over all swaps of the mentions in the texts
            change = ahead[kind][:, None] - ahead[kind][None, :]
            slope[kind] += 2 * fairness / len(kind) * ((mentions[kind][:, None] + mentions[kind][None, :]) * change).sum(axis=1)
        moved = ahead - slope / curvature
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - sparsity / curvature)
        constant -= 2 * error.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        if ((ahead - new) * (new - weights)).sum() > 0:  # the momentum points uphill
            next_pace, pace = 1.0, 1.0
        ahead, weights, pace = new + (pace - 1) / next_pace * (new - weights), new, next_pace
    kept = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(names[kept].tolist(), weights[kept].tolist())), float(constant))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic", most_rows: int = 10_000, **options) -> ToxicityModel:
    """Fit a model to labelled documents.

    Uses at most ``most_rows`` labelled rows, chosen by a hash of their id, so that the
    model's cost does not grow with the data. Rows with a null id, text or label are left out.
    Options as in ``fit``.
    """
    key, label = free_name(docs, "_id"), free_name(docs, "_toxic")
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(toxic).isNotNull()).select(F.col(id_column).alias(key), F.col(toxic).cast("int").alias(label))
    chosen = chosen.orderBy(F.xxhash64(key), key, label).limit(most_rows)

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(sorted(word_features(t)), "i8") for t in texts], dtype=object)

    rows = docs.join(F.broadcast(chosen), F.col(id_column) == F.col(key)).where(F.col(text).isNotNull())
    found = rows.select(label, features(text).alias("features")).toArrow()
    texts = found["features"].combine_chunks()
    split = np.split(texts.values.to_numpy(), texts.offsets.to_numpy()[1:-1]) if len(texts) else []
    return fit(split, found[label].to_numpy(), **options)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The model's score of each whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text_of(text))
