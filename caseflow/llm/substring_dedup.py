"""Removal of word sequences that an earlier document has, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash of its
shingles of a few words. Neighbouring windows mostly share it, and such a run of windows
travels as one packed string, a piece, to the bucket of its minimiser. Equal windows meet
there, are sorted, and each gets the smallest id that has it. Pieces with a repeated window
go back to their documents, which drop the words that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import free_name, saved, text_of

LAST = 2**63 - 1  # order of rows without an id
SHINGLE_WORDS = 2
MOST_WINDOWS = 64  # in one piece
LONG_WORD = 256  # bytes; longer words are hashed one by one
#: Bytes of text that are cut at once; a longer text is cut on its own.
TEXT_AT_ONCE = 1 << 20
#: Words of pieces that a bucket should hold; a bucket with four times as many is split.
BUCKET_WORDS = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers, so that their order says nothing about the words."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _combined(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive values."""
    count = len(hashes) - length + 1
    total = np.zeros(count, "u8")
    for i in range(length):
        total = total * _ODD + hashes[i : i + count]
    return _mixed(total)


def _word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, the same wherever the word stands."""
    length = stops - starts
    total = length.astype("u8")
    for i in np.flatnonzero(length > LONG_WORD).tolist():
        total[i] = xxhash.xxh64_intdigest(data[starts[i] : stops[i]].tobytes())
    eight = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, "u1")), strides=(1,))  # the bytes from each place on
    unread = np.flatnonzero(length <= LONG_WORD)
    for i in range(0, LONG_WORD, 8):
        unread = unread[length[unread] > i]
        if not len(unread):
            break
        others = 64 - 8 * np.minimum(length[unread] - i, 8).astype("u8")  # bits of later words
        total[unread] = _mixed(total[unread] * _ODD + (eight[starts[unread] + i] << others))
    return total


@dataclass
class Pieces:
    """Runs of windows of some texts: first word, windows, bucket and bytes of each."""

    text: np.ndarray  # number of the text
    word: np.ndarray  # first word, counted within its text
    windows: np.ndarray
    bucket: np.ndarray
    line: bytes  # all words, each with one space behind it
    start: np.ndarray  # first byte in ``line``
    stop: np.ndarray

    def strings(self) -> list[bytes]:
        return [self.line[a:b] for a, b in zip(self.start.tolist(), self.stop.tolist())]


def cut(texts: list[bytes], window: int, buckets: int, split: np.ndarray) -> Pieces | None:
    """Cut the windows of texts into pieces; None if no text has one.

    Every window has one bucket that depends on its words alone. In the buckets listed in
    ``split`` each window is a piece and its own hash, not its minimiser, deals it to a
    bucket from ``buckets`` up.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    white = _WHITE[data]
    after_white = np.append(True, white[:-1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    lengths = np.diff(np.searchsorted(np.flatnonzero(after_white & ~white), ends), prepend=0)
    if lengths.max(initial=0) < window:
        return None
    data = np.where(white, np.uint8(32), data)[~(white & after_white)]  # one space behind each word
    stops = np.flatnonzero(data == 32)
    starts = np.append(0, stops[:-1] + 1)
    of_text, first_word = np.repeat(np.arange(len(texts)), lengths), np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = _word_hashes(data, starts, stops)

    count = len(starts) - window + 1
    size = min(SHINGLE_WORDS, window)
    shingles = _combined(hashes, size)
    smallest = shingles[:count].copy()
    for i in range(1, window - size + 1):
        np.minimum(smallest, shingles[i : i + count], out=smallest)
    inside = of_text[:count] == of_text[window - 1 :]
    bucket = (smallest % np.uint64(buckets)).astype("i8")
    alone = np.isin(bucket, split)
    if alone.any():
        own = (_combined(hashes, window) % np.uint64(buckets)).astype("i8") + buckets
        bucket = np.where(alone, own, bucket)

    change = np.ones(count, bool)
    change[1:] = (smallest[1:] != smallest[:-1]) | (of_text[1:count] != of_text[: count - 1]) | alone[1:] | ~inside[:-1]
    first = np.flatnonzero(change)
    run_length = np.diff(np.append(first, count))
    place = np.arange(count) - np.repeat(first, run_length)
    first = np.flatnonzero((place % MOST_WINDOWS == 0) & inside)
    ends = np.append(np.flatnonzero((place % MOST_WINDOWS == 0) | ~inside), count)
    windows = ends[np.searchsorted(ends, first, side="right")] - first
    return Pieces(of_text[first], first - first_word[first], windows, bucket[first], data.tobytes(), starts[first], stops[first + windows + window - 2])


def _sections(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about TEXT_AT_ONCE bytes, with the place of the first."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > TEXT_AT_ONCE:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, texts[first:]


def first_ids(strings: list[bytes], ids: np.ndarray, window: int) -> np.ndarray:
    """For each window of each string in turn, the smallest id of a string that has it.

    Words become exact numbers and windows are sorted by a hash of theirs; neighbours with
    equal hashes are compared word by word.
    """
    words = pc.split_pattern(pa.array(strings, pa.large_binary()).cast(pa.large_string()), " ")
    numbers = words.flatten().dictionary_encode().indices.to_numpy()
    of_string = np.repeat(np.arange(len(strings)), np.diff(words.offsets.to_numpy()))
    count = len(numbers) - window + 1
    places = np.flatnonzero(of_string[:count] == of_string[window - 1 :])
    hashes = _combined(_mixed(numbers.astype("u8") + _ODD), window)[places]
    order = np.argsort(hashes)
    places_in_order, in_order = places[order], hashes[order]
    same = np.flatnonzero(in_order[1:] == in_order[:-1])
    differs = np.zeros(len(same), bool)
    for i in range(window):
        differs |= numbers[places_in_order[same] + i] != numbers[places_in_order[same + 1] + i]
    if differs.any():  # two windows share a hash: name them by all their words
        rows = np.lib.stride_tricks.sliding_window_view(numbers, window)[places]
        _, name = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(name.ravel(), kind="stable")
        in_order = name.ravel()[order]
    starts = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1])))
    id_in_order = ids[of_string[places[order]]]
    least = np.repeat(np.minimum.reduceat(id_in_order, starts), np.diff(np.append(starts, len(in_order))))
    found = np.empty(len(places), "i8")
    found[order] = least
    return found


def _key(piece: bytes) -> bytes:
    """128 bits that stand for a piece on the way back to its documents."""
    return xxhash.xxh3_128_digest(piece)


def _busy_buckets(docs: DataFrame, window: int, buckets: int, most_words: int) -> np.ndarray:
    """Buckets whose pieces hold more than ``most_words`` words; at most one for each so many."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in _sections([t.encode() for t in batch["text"]]):
                pieces = cut(texts, window, buckets, np.array([], "i8"))
                if pieces is not None:
                    counted = pd.Series(pieces.windows + window - 1).groupby(pieces.bucket).sum()
                    yield pd.DataFrame({"bucket": counted.index, "words": counted.values})

    counts = docs.select("text").mapInPandas(count, "bucket long, words long").groupBy("bucket").agg(F.sum("words").alias("words"))
    return np.array([row["bucket"] for row in counts.where(F.col("words") > most_words).select("bucket").collect()], "i8")


def _repeated_pieces(docs: DataFrame, window: int, buckets: int, split: np.ndarray) -> DataFrame:
    """Pieces with a window that a smaller id has, as (piece key, smallest id of each window)."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["order"].to_numpy()
            for first, texts in _sections([t.encode() for t in batch["text"]]):
                pieces = cut(texts, window, buckets, split)
                if pieces is not None:
                    found = pd.DataFrame({"bucket": pieces.bucket, "piece": pieces.strings(), "first": ids[first + pieces.text]})
                    # Copies within the batch travel once.
                    yield found.groupby(["bucket", "piece"], sort=False)["first"].agg(first="min", last="max").reset_index()

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        strings, last = group["piece"].tolist(), group["last"].to_numpy()
        firsts = first_ids(strings, group["first"].to_numpy(), window)
        windows = np.array([s.count(b" ") + 2 - window for s in strings])
        starts = np.cumsum(windows) - windows
        repeated = np.flatnonzero(np.minimum.reduceat(firsts, starts) < last)
        found = [firsts[starts[i] : starts[i] + windows[i]] for i in repeated]
        return pd.DataFrame({"key": [_key(strings[i]) for i in repeated], "firsts": found}, dtype=object)

    sent = docs.select("order", "text").mapInPandas(send, "bucket long, piece binary, first long, last long")
    distinct = sent.repartition("bucket").groupBy("bucket", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return distinct.groupBy("bucket").applyInPandas(meet, "key binary, firsts array<long>")


def _document_pieces(docs: DataFrame, window: int, buckets: int, split: np.ndarray) -> DataFrame:
    """Every document's pieces as (order, digest, first word, key)."""

    def cut_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, digests = batch["order"].to_numpy(), batch["digest"].to_numpy()
            for first, texts in _sections([t.encode() for t in batch["text"]]):
                pieces = cut(texts, window, buckets, split)
                if pieces is not None:
                    rows = first + pieces.text
                    yield pd.DataFrame({"order": ids[rows], "digest": digests[rows], "word": pieces.word, "key": [_key(s) for s in pieces.strings()]})

    return docs.select("order", "digest", "text").mapInPandas(cut_again, "order long, digest long, word int, key binary")


def repeated_words(df: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Rows of ``df`` with a repeated window, as (order, digest, starts of repeated windows).

    ``order`` is the id, or the largest long for a null id; ``digest`` is a hash of the text.
    """
    docs = df.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("order"), text_of(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, size // (2 * BUCKET_WORDS))  # pieces hold about half a word for each byte
    split = _busy_buckets(docs, window, buckets, 4 * BUCKET_WORDS)
    # Written first, so that a piece which very many documents share can be split in the join.
    repeated = saved(_repeated_pieces(docs, window, buckets, split), "repeated_pieces")
    pieces = _document_pieces(docs.withColumn("digest", F.xxhash64("text")), window, buckets, split)
    met = pieces.join(repeated, "key").select("order", "digest", F.posexplode("firsts").alias("at", "first"), "word").where(F.col("first") < F.col("order"))
    return met.groupBy("order", "digest").agg(F.collect_set(F.col("word") + F.col("at")).alias("starts"))


def _kept(text: str, starts: np.ndarray | None, window: int) -> tuple[str, int, int]:
    """The words left, joined by one space, with the number of all words and of removed ones."""
    words = text.encode().split()
    if starts is None or not len(starts):
        return b" ".join(words).decode(), len(words), 0
    covered = np.zeros(len(words) + 1, "i8")
    np.add.at(covered, starts, 1)
    np.add.at(covered, np.asarray(starts) + window, -1)
    gone = np.cumsum(covered[:-1]) > 0
    return b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode(), len(words), int(gone.sum())


def remove_repeated_windows(df: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 13, result: str = "kept") -> DataFrame:
    """The rows of ``df`` with a struct column ``result`` (text, n_words, n_removed).

    Words are runs of characters other than space and \\t to \\r, unchanged. A word goes if a
    window of ``window`` consecutive words that covers it also starts in a row with a smaller
    id; windows are judged on the input, not on what is left. The words that stay are joined
    by one space. A null text has no words. Rows with a null id count as later than all
    others, and rows with equal ids take nothing from each other; all rows are kept.
    """
    order, digest, starts = (free_name(df, c) for c in ("order_of_id", "text_digest", "window_starts"))
    found = repeated_words(df, id_column, text, window).toDF(order, digest, starts)
    keyed = df.withColumns({order: F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)), digest: F.xxhash64(text_of(text))})

    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept(t, s, window) for t, s in zip(texts, windows)], columns=["text", "n_words", "n_removed"])

    return keyed.join(found, [order, digest], "left").select(*[F.col(f"`{c}`") for c in df.columns if c != result], kept(text_of(text), starts).alias(result))
