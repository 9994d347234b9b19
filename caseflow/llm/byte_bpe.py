"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The byte-pair encoding of every prefix of a byte string ends in exactly one token, and a
sequence of tokens is the encoding of its bytes when each pair of neighbours is. So one
table, the last token of each prefix, holds the whole encoding: it grows exactly when
bytes are appended, and after an edit only the entries near it are computed anew.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.remembered import Remembered
from caseflow.llm.scratch import text_of

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs of tokens that one Python worker remembers before it starts afresh.
REMEMBERED_PAIRS = 500_000

#: The characters that \\s stands for.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file (base64, space, id)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Token ids by bytes, and which two tokens may stand side by side.

    A token's id is also the rank of the merge that makes it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.made: dict[bytes, int] = {}  # tokens that merges can make
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self._known: dict[int, bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            for i in range(1, len(token)):
                pair = self.made.get(token[:i]), self.made.get(token[i:])
                if None not in pair and self._stay_apart(*pair):
                    self.halves[rank], self.merges[pair] = pair, rank
                    break
            if len(token) == 1 or rank in self.halves:
                self.made[token] = rank
        self.longest = max(map(len, self.made))
        self.finder = ahocorasick.Automaton()
        for token, rank in self.made.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens from the latest on, and look at the parts that met.

        Had the two parts at the border a merge of a lower rank than the one undone last,
        it would have come first. Of two merges of one rank, the left one comes first.
        """
        undone = len(self.ranks) + 1
        while True:
            if self.merges.get((left, right), undone) < undone:
                return False
            if left > right and left in self.halves:
                undone, left = left, self.halves[left][1]
            elif right in self.halves:
                undone, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                undone, left = left, self.halves[left][1]
            else:
                return True

    def extend(self, data: bytes, last: list[int]) -> None:
        """Complete the table of last tokens, in which entry 0 stands for the empty prefix."""
        known, shift, done = self._known, len(self.ranks).bit_length(), len(last)
        if len(known) > REMEMBERED_PAIRS:
            known.clear()
        for at, (token, size) in self.finder.iter(data.decode("latin-1"), max(0, done - self.longest)):
            if at + 1 == done:
                if size < done:
                    pair = last[done - size] << shift | token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self._stay_apart(last[done - size], token)
                    if not fits:
                        continue
                last.append(token)
                done += 1


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, data
        self.last = [-1]
        vocabulary.extend(data, self.last)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the table so far stays as it is."""
        self.data += more
        self.vocabulary.extend(self.data, self.last)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from start to stop; returns the entries computed.

        An entry depends on the bytes and entries of one longest token before it. Once that
        many in a row come out as they were, all later ones are as they were too.
        """
        old, reach = self.last[stop:], self.vocabulary.longest
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start + 1 :]
        edited = start + len(new)  # old[i] was the entry of what is now prefix edited + i
        end = edited
        while end < len(self.data):
            end = min(len(self.data), end + 2 * reach)
            self.vocabulary.extend(self.data[:end], self.last)
            if end - reach > edited and self.last[end - reach + 1 :] == old[end - reach + 1 - edited : end + 1 - edited]:
                self.last += old[end + 1 - edited :]
                return end - start
        self.vocabulary.extend(self.data, self.last)
        return end - start

    def tokens(self) -> list[int]:
        """The encoding of the whole string, read from its end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.bytes_of[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes whole texts, each match of the split pattern by itself.

    No match holds white space behind another character, so texts are first cut there,
    and the ids of frequent words are remembered together with their punctuation.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = Vocabulary(ranks)
        self.cut = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        pieces = self.split(word)
        if len(pieces) > 1:
            return b"".join([self.words[piece] for piece in pieces])
        data = word.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(self.vocabulary, data).tokens()
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.cut(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_encoders: dict[bytes, TextEncoder] = {}


def _encoder(ranks_file: bytes) -> TextEncoder:
    """One encoder for each vocabulary and Python worker, so that it keeps what it remembers."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = TextEncoder(read_ranks(ranks_file.splitlines()))
    return _encoders[ranks_file]


def token_functions(spark: SparkSession, ranks_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions from a text column to packed ids, and from packed ids to bytes.

    The rank file is read where this is called and sent to the executors once.
    """
    with open(ranks_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(content.value)
        return pd.Series([encoder.encode(text) for text in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        encoder = _encoder(content.value)
        return pd.Series([encoder.decode(ids) for ids in packed], dtype=object)

    return encode, decode


def encode_and_decode(df: DataFrame, ranks_file: str | None = None, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of each whole text and the bytes that they decode to.

    ``ids`` holds little-endian unsigned 32-bit numbers without special tokens, ``decoded``
    the UTF-8 bytes. A null text counts as empty and gets empty bytes in both. Columns of
    these names are replaced; all others stay. The rank file defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode, decode = token_functions(df.sparkSession, ranks_file)
    return df.withColumn(ids, encode(text_of(text))).withColumn(decoded, decode(F.col(ids)))
