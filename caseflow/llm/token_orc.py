"""Token ids in ORC files that are in order of document id.

ORC keeps runs of integers compactly, splits a file into stripes that can be read side by
side, and holds for every stripe and every 10,000 rows the smallest and largest value of
each column. With the rows in order of id, and Bloom filters on it, a reader skips all
stripes without a document that it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.remembered import Remembered
from caseflow.llm.scratch import text_of

PUNCTUATION = ".,;:!?#*$%&|"
TEXT_AT_ONCE = 4 << 20  # bytes of text whose words are looked up together

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordTokenizer:
    """A tokenizer for lower-cased words that drops white space, with a memory of words.

    Such a tokenizer sees each word only by itself, and its letters apart from punctuation
    behind them. Texts are cut there and their words looked up, each once for a group of
    texts. The tokenizer's model encodes new words of common letters directly, as normalizing
    and cutting would leave them whole; all others pass through the whole tokenizer. Its only
    added tokens are special ones. Ids are packed as little-endian signed 32-bit numbers.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer, self.model, self.words = tokenizer, tokenizer.model, Remembered(self._encode_word)
        cut = tokenizer.pre_tokenizer.pre_tokenize_str
        latin_greek_cyrillic = [c for c in map(chr, range(0x530)) if c.isalpha()]
        self.letters = {c for c in latin_greek_cyrillic if tokenizer.normalizer.normalize_str(c) == c and len(cut(f"a{c}a")) == 1}
        self.spelling = {ord(c): cut(c)[0][0] for c in self.letters}  # a model may know letters by their bytes
        any_case = "".join(c for c in latin_greek_cyrillic if tokenizer.normalizer.normalize_str(c) in self.letters)
        self.letter_and_mark = f"([{any_case}])([{PUNCTUATION}])"

    def _encode_word(self, word: str) -> bytes:
        if self.letters.issuperset(word):
            ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
            return pack(f"<{len(ids)}i", *ids)
        stem = word.rstrip(PUNCTUATION)
        if stem != word and stem.lower()[-1:].isalpha() and is_normalized("NFC", stem):  # else it may end in a mark
            return self.words[stem] + self.words[word[len(stem) :]]
        lower = word.lower()
        if lower != word and (word.isascii() or lower.isalpha() and "\u03a3" not in word):  # a last sigma has a form of its own
            return self.words[lower]
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, then ``end_id``."""
        apart = pc.replace_substring_regex(texts, self.letter_and_mark, r"\1 \2")
        words = pc.ascii_split_whitespace(apart)  # the tokenizer drops all other white space
        coded = words.flatten().dictionary_encode()
        packed = [self.words[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        ids = _lists(np.cumsum([0, *map(len, packed)]) // 4, np.frombuffer(b"".join(packed), "<i4")).take(coded.indices)
        ends = ids.offsets.take(words.offsets).to_numpy()
        return _lists(ends + np.arange(len(ends)), np.insert(ids.values.to_numpy(), ends[1:], end_id))


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenize(df: DataFrame, id_column: str, text: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Rows (doc_id, ids) in the order of ``df``: the ids of each whole text, then ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if content.value not in _tokenizers:  # one for each vocabulary and Python worker
            _tokenizers[content.value] = WordTokenizer(Tokenizer.from_str(content.value))
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype="i8")
            cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_AT_ONCE)) + 1).tolist(), batch.num_rows]
            for first, end in pairwise(cuts):
                rows = batch.slice(first, end - first)
                ids = _tokenizers[content.value].encode(rows["text"], end_id)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    return df.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_ids(df: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every whole text to ORC files in ascending order of id.

    Each file holds a range of ids and the column ``part`` numbers the files in this order.
    A null text counts as empty and gets only ``end_id``; null ids come first. Rows with
    the same id stay together, in no set order. ``path`` must not exist yet.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = df.select(id_column, text).repartitionByRange(parts, id_column).sortWithinPartitions(id_column)
    tokenize(in_order, id_column, text, tokenizer_file, end_id).withColumn("part", F.spark_partition_id()).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """The rows (doc_id, ids, part) of these files; ``wanted`` ids are looked up by the files' indexes."""
    found = spark.read.schema("doc_id long, ids array<int>, part int").orc(path)
    return found if wanted is None else found.where(F.col("doc_id").isin(wanted))


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the sum of ``n_tokens`` of all documents before this one.

    ``tokens`` has doc_id, part and n_tokens. Sums run within the files' ranges; only one
    sum for each file is added up across them. Equal ids have no set order.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.groupBy("part").agg(F.sum("n_tokens").alias("sum")).select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = tokens.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("offset")).drop("offset")


def ids_crc32(ids: Column) -> Column:
    """The unsigned CRC-32 of token ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def crc32(lists: pa.Array) -> pa.Array:
        data = memoryview(lists.values.to_numpy().astype("<i4")).cast("B")
        ends = (lists.offsets.to_numpy().astype("i8") * 4).tolist()
        return pa.array([zlib.crc32(data[start:end]) for start, end in pairwise(ends)], pa.int64())

    return crc32(ids)
