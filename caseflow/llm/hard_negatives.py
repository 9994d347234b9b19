"""Hard negatives for contrastive training, found exactly with bounds from segment summaries.

Each vector is stored with the mean and the deviation of its segments. For two vectors and
one segment of L entries, the inner product lies within L * mean * mean' plus or minus the
product of the deviations' norms. Bounds over one segment come first, then over more and
shorter ones; only pairs that may still matter are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved
from caseflow.llm.vectors import entries_of_all, matrix

SEGMENTS = 16  # stored for each vector; four neighbours make a longer one
ANCHORS_AT_ONCE = 8_192  # sent to all tasks in one pass over the vectors
PAIRS_AT_ONCE = 2_000_000  # held in a task's memory
NONE = -(2**63)  # score of an empty place

ROW_SCHEMA = "id long, label string, vector array<long>, means array<double>, norms array<double>"
FOUND_SCHEMA = "anchor int, place int, other_id long, score long"


def segment_summaries(vectors: np.ndarray, segments: int = SEGMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment, and the norm of its entries' deviations from it; short vectors count as padded with zeros."""
    length = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * length))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, length)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def longer_segments(means: np.ndarray, norms: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The summaries of segments four times as long, from those of segments of ``length`` entries."""
    means, norms = means.reshape(len(means), -1, 4), norms.reshape(len(norms), -1, 4)
    mean = means.mean(axis=2)
    return mean, np.sqrt((norms**2 + length * (means - mean[:, :, None]) ** 2).sum(axis=2))


class Side:
    """Vectors with their summaries, from one segment to the stored ones."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, means: np.ndarray, norms: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        length = -(-vectors.shape[1] // SEGMENTS)
        self.levels = [(means, norms, length)]
        while self.levels[0][0].shape[1] > 1:
            means, norms, length = self.levels[0]
            self.levels.insert(0, (*longer_segments(means, norms, length), 4 * length))

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Side:
        return cls(rows["id"].to_numpy(), rows["label"].to_numpy(), *(matrix(rows[c]) for c in ("vector", "means", "norms")))


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors without rounding; fails if one exceeds 64 bits."""
    most = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    if most < 2**53:
        return (left.astype("f8") @ right.astype("f8").T).astype("i8")
    return (left.astype(object) @ right.astype(object).T).astype("i8")


def scores_between(anchors: Side, rows: Side, a: np.ndarray, r: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Exact scores from ``low`` to ``high`` of chosen anchors (a) and rows (r), as (anchor, row, score).

    ``low`` and ``high`` have one entry for each of ``a``. Anchors and rows leave when the
    bounds rule out all their pairs; what the last bounds leave is scored.
    """
    step = max(1, PAIRS_AT_ONCE // max(1, len(r)))
    for top in range(0, len(a), step):
        some, rest, least, most = a[top : top + step], r, low[top : top + step], high[top : top + step]
        for (means, norms, length), (row_means, row_norms, _) in zip(anchors.levels, rows.levels):
            middle = length * (means[some] @ row_means[rest].T)
            spread = norms[some] @ row_norms[rest].T
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding never rules out a pair
            open_ = (middle + spread >= least[:, None]) & (middle - spread <= most[:, None])
            of_anchor, of_row = open_.any(axis=1), open_.any(axis=0)
            some, least, most, rest = some[of_anchor], least[of_anchor], most[of_anchor], rest[of_row]
            if not len(some) or not len(rest):
                break
        else:
            score = exact_scores(anchors.vectors[some], rows.vectors[rest])
            x, y = np.nonzero((score >= least[:, None]) & (score <= most[:, None]))
            yield some[x], rest[y], score[x, y]


class Best:
    """The first ``count`` rows for each place: higher scores first, ties by smaller id."""

    def __init__(self, places: int, count: int):
        self.scores, self.ids = np.full((places, count), NONE), np.full((places, count), 2**63 - 1)

    def least(self) -> np.ndarray:
        """The score that a row needs for each place."""
        return self.scores[:, -1]

    def add(self, place: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        useful = scores >= self.least()[place]
        place, ids, scores = place[useful], ids[useful], scores[useful]
        if not len(place):
            return
        met, count = np.unique(place), self.scores.shape[1]
        place = np.concatenate((place, np.repeat(met, count)))
        ids = np.concatenate((ids, self.ids[met].ravel()))
        scores = np.concatenate((scores, self.scores[met].ravel()))
        order = np.lexsort((ids, -1 - scores, place))  # -1 - x turns the order of all longs
        place, ids, scores = place[order], ids[order], scores[order]
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        taken = (starts[:, None] + np.arange(count)).ravel()
        self.scores[met], self.ids[met] = scores[taken].reshape(-1, count), ids[taken].reshape(-1, count)

    def rows(self) -> pd.DataFrame:
        place, column = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"place": place, "other_id": self.ids[place, column], "score": self.scores[place, column]})


def _by_label(labels: np.ndarray) -> dict[str, np.ndarray]:
    return {label: np.asarray(places) for label, places in pd.Series(labels).groupby(labels).indices.items()}


def _positives(rows: DataFrame, anchors: pd.DataFrame, count: int) -> DataFrame:
    """Each task's best rows with an anchor's own label."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen, best = Side.of(anchors), Best(len(anchors), count)
        groups = _by_label(chosen.labels)
        for batch in batches:
            if not len(batch):
                continue
            side = Side.of(batch)
            for label, r in _by_label(side.labels).items():
                a = groups.get(label, np.array([], int))
                # The first rows alone set a bar that bounds can work with.
                for part in (r[: 4 * count], r[4 * count :]):
                    for x, y, score in scores_between(chosen, side, a, part, best.least()[a].astype("f8"), np.full(len(a), np.inf)):
                        other = chosen.ids[x] != side.ids[y]
                        best.add(x[other], side.ids[y[other]], score[other])
        yield best.rows().assign(anchor=lambda found: found["place"])[["anchor", "place", "other_id", "score"]]

    return rows.mapInPandas(search, FOUND_SCHEMA)


def _negatives(rows: DataFrame, anchors: pd.DataFrame, positives: pd.DataFrame, count: int, least_share: int) -> DataFrame:
    """Each task's best rows of other labels for each positive (anchor, score)."""
    of, top = positives["anchor"].to_numpy(), positives["score"].to_numpy()
    bottom = np.array([-(-least_share * int(s) // 100) for s in top])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen, best = Side.of(anchors), Best(len(of), count)
        groups = _by_label(chosen.labels)
        by_anchor = np.argsort(of, kind="stable")
        starts = np.searchsorted(of[by_anchor], np.arange(len(anchors) + 1))
        for batch in batches:
            if not len(batch):
                continue
            side = Side.of(batch)
            for label, a in groups.items():
                a = a[starts[a + 1] > starts[a]]
                if not len(a):
                    continue
                r = np.flatnonzero(side.labels != label)
                bar = np.maximum(bottom, best.least())[by_anchor].astype("f8")
                low = np.array([bar[starts[i] : starts[i + 1]].min() for i in a])
                high = np.array([top[by_anchor[starts[i] : starts[i + 1]]].max() for i in a], "f8")
                for x, y, score in scores_between(chosen, side, a, r, low, high):
                    repeats = starts[x + 1] - starts[x]
                    pair = np.repeat(np.arange(len(x)), repeats)
                    within = np.arange(len(pair)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                    place = by_anchor[starts[x[pair]] + within]
                    fits = (score[pair] >= bottom[place]) & (score[pair] <= top[place])
                    best.add(place[fits], side.ids[y[pair[fits]]], score[pair[fits]])
        yield best.rows().assign(anchor=lambda found: of[found["place"]])[["anchor", "place", "other_id", "score"]]

    return rows.mapInPandas(search, FOUND_SCHEMA)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first rows of all tasks for each place, numbered from 1."""
    order = Window.partitionBy("place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def with_summaries(df: DataFrame, id_column: str, label: str, vector: str) -> DataFrame:
    """Rows that take part, with the summaries of their segments, written once."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                means, norms = segment_summaries(matrix(batch["vector"]))
                yield batch.assign(means=list(means), norms=list(norms))

    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    return saved(rows.dropna().mapInPandas(summarise, ROW_SCHEMA), "summarised_vectors")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_column: str = "id",
    label: str = "label",
    vector: str = "vector",
    positives: int = 5,
    negatives: int = 5,
    least_share: int = 80,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that score almost as high.

    Vectors are arrays of longs of one length; a score is an inner product with the anchor.
    Higher scores come first, ties by smaller id. An anchor's positives are its first rows
    of the same label with another id. A negative scores at least ``least_share`` percent of
    the positive and at most as much. ``is_anchor`` is a condition on a column ``id``.

    Rows with a null id, label or vector take no part. Repeated rows count as often as they
    occur, and a repeated anchor is answered each time. Anchors are read in passes of at
    most ANCHORS_AT_ONCE, each of which is sent to all tasks; other rows stay where they
    are. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = df.sparkSession
    rows = with_summaries(df, id_column, label, vector)
    entries_of_all(rows, "vector")
    results = []
    for anchors in _passes(rows.where(is_anchor)):
        found = _ranked(_positives(rows, anchors, positives), positives).select("anchor", "other_id", "score").toPandas()
        found = found.sort_values(["anchor", "score", "other_id"], ascending=[True, False, True], ignore_index=True)
        places = pd.DataFrame({"place": range(len(found)), "anchor_id": anchors["id"].to_numpy()[found["anchor"]], "positive_id": found["other_id"], "positive_score": found["score"]})
        if len(found):
            known = F.broadcast(spark.createDataFrame(places, "place int, anchor_id long, positive_id long, positive_score long"))
            results.append(saved(_ranked(_negatives(rows, anchors, found, negatives, least_share), negatives).join(known, "place"), "hard_negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not results:
        return spark.createDataFrame([], columns)
    together = results[0]
    for more in results[1:]:
        together = together.unionByName(more)
    return together.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _passes(anchors: DataFrame) -> Iterator[pd.DataFrame]:
    """The anchors in groups of at most ANCHORS_AT_ONCE, one at a time in memory."""
    count = anchors.count()
    parts = -(-count // (ANCHORS_AT_ONCE // 2))
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, parts)))
    for number in range(parts):
        group = anchors.where(part == number).toPandas()
        for top in range(0, len(group), ANCHORS_AT_ONCE):
            yield group.iloc[top : top + ANCHORS_AT_ONCE].reset_index(drop=True)
