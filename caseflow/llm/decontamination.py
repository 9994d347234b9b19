"""Finding passages of a benchmark in documents by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words. A document holds a window only
if it holds every shingle of it, so it is enough to look each window up by one necessary
shingle: the one that is rarest in the documents. A hit tells where the window would have
to lie; it counts if it fits into the document there and all its words are equal.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved, text_of

#: Bytes that separate words (all of ASCII but letters and digits) become spaces, A-Z lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

HITS = "array<struct<item_id:long,start:int,stop:int>>"


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split()


@dataclass
class Windows:
    """The distinct windows of some benchmark items and the shingles to find them by."""

    shingle_words: int
    items: dict[tuple[bytes, ...], list[int]] = field(default_factory=lambda: defaultdict(list))
    lookup: dict[tuple[bytes, ...], list[tuple[int, tuple[bytes, ...]]]] = field(default_factory=dict)

    def add(self, item_id: int, text: str, window_words: int) -> int:
        """Add an item's windows (a shorter item is one window); returns bytes used, roughly."""
        words, size = words_of(text), 0
        for at in range(max(1, len(words) - window_words + 1) if words else 0):
            window = tuple(words[at : at + window_words])
            if item_id not in self.items[window][-1:]:
                self.items[window].append(item_id)
            size += 200
        return size + len(text)

    def shingles(self, window: tuple[bytes, ...]) -> list[tuple[bytes, ...]]:
        size = min(self.shingle_words, len(window))
        return [window[i : i + size] for i in range(len(window) - size + 1)]

    def order_by_rarity(self, counts: dict[tuple[bytes, ...], int]) -> None:
        """Choose for each window its rarest shingle; windows without a match can't occur."""
        self.lookup = defaultdict(list)
        for window in self.items:
            found = self.shingles(window)
            at = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), found[i]))
            if counts.get(found[at], 0):
                self.lookup[found[at]].append((at, window))


def _matches(words: list[bytes], wanted: dict, by_start: dict[bytes, tuple[int, ...]]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
    """Positions and texts of all wanted shingles in a document."""
    for at in [i for i, word in enumerate(words) if word in by_start]:
        for size in by_start[words[at]]:
            shingle = tuple(words[at : at + size])
            if shingle in wanted:
                yield at, shingle


def _sizes_by_first_word(shingles) -> dict[bytes, tuple[int, ...]]:
    sizes = defaultdict(set)
    for shingle in shingles:
        sizes[shingle[0]].add(len(shingle))
    return {word: tuple(found) for word, found in sizes.items()}


def _spans(words: list[bytes], windows: Windows, by_start: dict[bytes, tuple[int, ...]]) -> list[dict]:
    """For each item, the stretches of the document that its windows cover."""
    starts = defaultdict(set)
    for at, shingle in _matches(words, windows.lookup, by_start):
        for offset, window in windows.lookup[shingle]:
            start = at - offset
            if start >= 0 and start + len(window) <= len(words) and tuple(words[start : start + len(window)]) == window:
                for item_id in windows.items[window]:
                    starts[item_id].add((start, start + len(window)))
    found = []
    for item_id in sorted(starts):
        for start, stop in sorted(starts[item_id]):
            if found and found[-1]["item_id"] == item_id and start <= found[-1]["stop"]:
                found[-1]["stop"] = max(stop, found[-1]["stop"])
            else:
                found.append({"item_id": item_id, "start": start, "stop": stop})
    return found


def _span_finder(shared: Broadcast[Windows]) -> Callable[[Column], Column]:
    @F.pandas_udf(HITS)
    def spans(texts: pd.Series) -> pd.Series:
        by_start = _sizes_by_first_word(shared.value.lookup)
        return pd.Series([_spans(words_of(t), shared.value, by_start) for t in texts], dtype=object)

    return spans


def _blocks(benchmark: DataFrame, item_id: str, text: str, window_words: int, shingle_words: int, block_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of a bounded size."""
    windows, size = Windows(shingle_words), 0
    rows = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(F.col(item_id).cast("long"), text)
    for key, words in rows.toLocalIterator():
        size += windows.add(key, words, window_words)
        if size >= block_bytes:
            yield windows
            windows, size = Windows(shingle_words), 0
    if windows.items:
        yield windows


def _count_in(docs: DataFrame, windows: Windows, text: str) -> dict[tuple[bytes, ...], int]:
    """How often each shingle of the windows occurs in all documents."""
    wanted = {s: i for i, s in enumerate(sorted({s for w in windows.items for s in windows.shingles(w)}))}
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_start, counts = _sizes_by_first_word(shared.value), Counter()
        for batch in batches:
            for words in map(words_of, batch["text"]):
                counts.update(shared.value[s] for _, s in _matches(words, shared.value, by_start))
        yield pd.DataFrame({"shingle": list(counts), "times": list(counts.values())}, dtype="int64")

    rows = docs.select(text_of(text).alias("text")).mapInPandas(count, "shingle long, times long").groupBy("shingle").sum("times").collect()
    names = list(wanted)
    return {names[shingle]: times for shingle, times in rows}


def with_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    shingle_words: int = 5,
    block_bytes: int = 64_000_000,
) -> DataFrame:
    """Add the column benchmark_spans: where each benchmark item's windows lie in the whole text.

    Each entry has an item_id (a whole number) and word positions start (included) and stop
    (excluded). Windows are ``window_words`` consecutive words; an item of fewer is one
    window. A null text has no words; items with a null id or text are left out.

    The benchmark goes through the driver in blocks of ``block_bytes``; each block is sent
    to the executors and compared with all documents, which are never shuffled. Documents
    with the spans of one block are written to the shared folder before the next block is
    sent, so that executors hold one block at a time, however large the benchmark is.
    """
    found, sent = docs.withColumn("benchmark_spans", F.array().cast(HITS)), None
    for windows in _blocks(benchmark, item_id, item_text, window_words, shingle_words, block_bytes):
        if sent is not None:
            found = saved(found, "benchmark_spans")
            sent.unpersist()
        windows.order_by_rarity(_count_in(docs, windows, text))
        sent = docs.sparkSession.sparkContext.broadcast(windows)
        found = found.withColumn("benchmark_spans", F.concat("benchmark_spans", _span_finder(sent)(text_of(text))))
    return found


def word_count(text: str = "text") -> Column:
    """Words of the text as ``words_of`` finds them; a null text has none."""
    spaced = F.trim(F.regexp_replace(text_of(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)


def words_hit(spans: Column) -> Column:
    """Number of words that the spans cover, each word once."""
    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))
    return F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["stop"]).alias("end"),
            (seen["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(seen["end"], s["start"]))).alias("hit"),
        ),
        lambda seen: seen["hit"],
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_share: float = 0.05, **options) -> DataFrame:
    """Add benchmark_spans, n_words, n_hit and contaminated to every document.

    A document is contaminated if benchmark windows cover at least ``least_share`` of its
    words. Columns of these names are replaced; options as in ``with_benchmark_spans``.
    """
    found = with_benchmark_spans(docs, benchmark, text, **options)
    found = found.withColumn("n_words", word_count(text).cast("long")).withColumn("n_hit", words_hit(F.col("benchmark_spans")).cast("long"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words")))
