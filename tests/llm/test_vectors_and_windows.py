"""Hard negatives, whitening and repeated windows against plain versions, on small rows made up here."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import hard_negatives, queries, substring_dedup, vectors, whitening

VECTORS = "vec_id long, embedding array<float>, label int, id string, vector string"


def embeddings(rng, count, size, spread=0.4):
    """Rows around a few centres, with ties, copies, absent parts and clashing columns."""
    centres = rng.normal(size=(4, size))
    rows = [(i, (centres[i % 4] + spread * rng.normal(size=size)).tolist(), int(rng.integers(0, 4))) for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i][2]) for i in range(20)]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, []]
    rows += [(1000 + i * 100, v, 1) for i, v in enumerate(odd)] + [(1900, rows[0][1], None)]
    return [(*row, "taken", "taken") for row in rows]


def whole(rows):
    kept = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return kept, np.floor(256 * np.array([r[1] for r in kept], "f4").astype("f8")).astype("i8")


@pytest.mark.parametrize("size", [3, 40])
def test_hard_negatives_equal_brute_force(spark, tmp_path, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 2)
    rows = embeddings(np.random.default_rng(1), 460, size)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept, x = whole(rows)
    labelled = [i for i, r in enumerate(kept) if r[2] is not None]
    ids = {i: kept[i][0] for i in labelled}
    label = {i: (kept[i][2] + 1) % 10 if ids[i] % 7 == 0 else kept[i][2] for i in labelled}
    expected = []
    for a in (i for i in labelled if ids[i] % 100 == 0):
        score = {i: int(x[i] @ x[a]) for i in labelled}
        ranked = sorted(labelled, key=lambda i: (-score[i], ids[i]))
        for p in [i for i in ranked if label[i] == label[a] and i != a][:5]:
            hard = [i for i in ranked if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(ids[a], ids[p], k, ids[n], score[p], score[n]) for k, n in enumerate(hard[:5], 1)]
    found = queries.hard_negative_pairs(spark, str(tmp_path))
    assert dict(found.dtypes)["rank"] == "int" and len(expected) > 20
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_bounds_hold_and_large_scores_stay_exact():
    rng = np.random.default_rng(2)
    x, y = rng.integers(-300, 300, (50, 37)), rng.integers(-300, 300, (60, 37))
    sides = [hard_negatives.Side(np.arange(len(v)), np.zeros(len(v)), v, *hard_negatives.segment_summaries(v)) for v in (x, y)]
    widths = []
    for (m, d, length), (n, e, _) in zip(*(s.levels for s in sides)):
        assert (np.abs(x @ y.T - length * (m @ n.T)) <= d @ e.T + 1e-6).all()
        widths.append((d @ e.T).mean())
    assert widths == sorted(widths, reverse=True) and len(widths) == 3
    big = np.array([[2**30 + 1, 3]])
    assert hard_negatives.exact_scores(big, big)[0, 0] == (2**30 + 1) ** 2 + 9


def test_whitening_equals_eigenvectors(spark, tmp_path):
    rows = embeddings(np.random.default_rng(3), 300, 6)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept, x = whole(rows)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 4 * len(kept) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in kept]].to_numpy()
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-9)
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values / np.trace(np.cov(fit.T, bias=True)))
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(found["vec_id"], found["deviation"])) == dict(zip((r[0] for r in kept), deviation))


def test_whitening_of_flat_equal_and_absent_vectors(spark):
    def fit(rows):
        return whitening.fit_whitening(spark.createDataFrame([(r,) for r in rows], "vector array<long>"))

    corners = fit([[5, 0, 0, 1], [-5, 0, 0, 1], [0, 5, 0, 1], [0, -5, 0, 1], [0, 0, 2, 1], [0, 0, -2, 1]])  # a tied first variance
    assert np.allclose(corners.variances, [50 / 6, 50 / 6, 8 / 6]) and corners.identity_error < 1e-9
    assert len(fit([[1, 2], [1, 2]]).variances) == 0 and fit([]) is None
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        fit([[1], [1, 2]])
    large = fit([[2**40, 0], [0, 2**40]])
    assert whitening.squared_deviations(np.array([[2**40, 0]]), large) == [None]


def test_vectors_with_absent_parts_are_null(spark):
    cases = [None, [], [1.0, None], [float("nan")], [float("-inf")], [-0.001, 1.5]]
    found = spark.createDataFrame([(c,) for c in cases], "v array<double>").select(vectors.whole_entries("v")).collect()
    assert [r[0] for r in found] == [None] * 5 + [[-1, 384]]


def plain(rows, window):
    """(words, removed words, digest of the rest) of each row, by a dictionary of all windows."""
    words = [(LAST if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for j in range(len(w) - window + 1):
            key = tuple(w[j : j + window])
            first[key] = min(i, first.get(key, i))
    found = []
    for i, w in words:
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j : j + window])] < i for k in range(j, j + window)}
        found.append((len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()))
    return found


LAST = substring_dedup.LAST


@pytest.mark.parametrize("bucket_words", [500_000, 200])
def test_repeated_windows_equal_brute_force(spark, tmp_path, bucket_words, monkeypatch):
    """With small buckets, all that a common phrase gathers is split."""
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", bucket_words)
    rng = random.Random(4)
    line = lambda n: " ".join(rng.choices([f"w{i}" for i in range(300)], k=n))
    passage, phrase = line(70), line(9)
    texts = [None, "", " \n", "a", line(12), line(13), "x y " * 300, "ß 漢字 é\x0b" * 40, "b" * 9000 + " " + line(20)]
    texts += [f"{line(rng.randint(0, 30))} {phrase} {line(20)}\n{passage if i % 3 else line(9)}\t{line(5)}" for i in range(90)]
    texts += texts[4:12] + [passage.replace(" ", "  \n"), passage.upper()]
    rows = [(i * 7 % 113 + 1, t) for i, t in enumerate(texts)]
    docs = [(i, t, "taken") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, kept string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_repeated_windows(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    expected = sorted((i, *rest) for (i, _), rest in zip(rows, plain(rows, 13)))
    assert sorted(map(tuple, found.collect())) == expected and sum(r[2] for r in expected) > 3000


def test_windows_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (2, "a b c x"), (2, "a b c x"), (2, "q a b c"), (1, "z z z z"), (None, "a b c d"), (None, "m n o"), (3, "m n o z z z")]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, text_digest int, order_of_id int")
    found = substring_dedup.remove_repeated_windows(df, window=3).collect()
    texts = sorted((r["doc_id"] or 0, r["kept"]["text"], r["kept"]["n_removed"]) for r in found)
    assert texts == sorted([(0, "d", 3), (0, "d", 3), (0, "", 3), (2, "a b c x", 0), (2, "a b c x", 0), (2, "q a b c", 0), (1, "z z z z", 0), (3, "m n o", 3)])
    assert substring_dedup.remove_repeated_windows(df.where("doc_id > 5")).collect() == []


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_combined", lambda hashes, length: np.zeros(len(hashes) - length + 1, "u8"))
    found = substring_dedup.first_ids([b"a b c", b"b c d", b"a b c e"], np.array([5, 4, 3]), 3)
    assert found.tolist() == [3, 4, 3, 3]


def test_a_window_meets_its_copies_wherever_it_stands():
    phrase = b"short abcdefgh abcdefghi \xe6\xbc\xa2\xe5\xad\x97\x1cnot-white abcdefghabcdefghx"
    texts = [phrase, b"one\t\n two " + phrase.replace(b" ", b" \r\n"), b"", b"a b", phrase + b" three"]
    pieces = substring_dedup.cut(texts, 5, 1000, np.array([], "i8"))
    windows = {}
    for text, word, bucket, piece in zip(pieces.text.tolist(), pieces.word.tolist(), pieces.bucket.tolist(), pieces.strings()):
        words = piece.split(b" ")
        for i in range(len(words) - 4):
            windows.setdefault(b" ".join(words[i : i + 5]), []).append((text, word + i, bucket))
    assert [found[:2] for found in windows[phrase]] == [(0, 0), (1, 2), (4, 0)]
    assert len({found[2] for found in windows[phrase]}) == 1


def test_windows_are_matched_faster_than_their_words_are_sorted():
    """Matching windows is most of the work, and numbering their words one by one would double it."""
    rows = np.random.default_rng(1).zipf(1.2, (20_000, 18)).clip(max=10**9).tolist()
    strings = [b" ".join(b"%x" % word for word in row) for row in rows]

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    matching = seconds(lambda: substring_dedup.first_ids(strings, np.arange(len(strings)), 13))
    assert matching < 0.65 * seconds(lambda: sorted(b" ".join(strings).split()))
