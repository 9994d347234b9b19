"""Near-duplicate texts by SimHash fingerprints and exact tiled comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.scratch import free_name, saved, text_of

#: For each byte value, its eight bits as eight counters of one byte each.
_BITS_AS_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A-Z are lower-cased; words are runs of characters other than space and \\t to \\r.
    A bit is 1 if it is set in more than half of the XXH64 values of all shingles,
    repeats included. A text with fewer words than a shingle counts as one shingle;
    a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-size])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], dtype="<u8")
    lanes = _BITS_AS_BYTES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # 255 fit into a byte
    counts = np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def linked_within(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within ``max_bits`` between two tiles connect.

    Compares every value of one tile with every value of the other, but returns a star
    for each connected set instead of all its pairs. Values are unsigned.
    """
    values = np.concatenate((left, right))
    label = np.arange(len(values))
    rows = max(1, 1_000_000 // max(1, len(right)))
    for top in range(0, len(left), rows):
        near = np.bitwise_count(left[top : top + rows, None] ^ right[None, :]) <= max_bits
        a, b = np.nonzero(near)
        a, b = a + top, b + len(left)
        while len(a):
            a, b = label[a], label[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():
                label = label[label]
    other = np.flatnonzero(values != values[label])
    return values[other], values[label[other]]


def _segment_counts(column: str, segments: int) -> Column:
    """Set bits in each of the equal segments of a 64-bit number, as one array."""
    width = 64 // segments
    mask = (1 << width) - 1
    return F.array(*[F.bit_count(F.shiftrightunsigned(F.col(column), i * width).bitwiseAND(F.lit(mask).cast("long"))).cast("int") for i in range(segments)])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, segments: int = 4, tile_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has distinct 64-bit numbers in column ``fingerprint``. Values with the
    same number of set bits in each of ``segments`` segments share tiles of about
    ``tile_rows`` values. Differing bits are at least the sum of the differences of these
    counts, so a pair of tiles is compared only if that sum is within ``max_bits``; then
    every value of one is compared with every value of the other. More segments skip more
    pairs and copy each tile to more partners; 8 suits billions of distinct values.
    """
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=segments) if sum(map(abs, s)) <= max_bits and s >= (0,) * segments]
    counted = fingerprints.select("fingerprint", _segment_counts("fingerprint", segments).alias("bits"))
    parts = counted.groupBy("bits").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = saved(
        counted.join(parts, "bits")
        .groupBy("bits", F.expr("pmod(xxhash64(fingerprint), parts)").alias("part"))
        .agg(F.collect_list("fingerprint").alias("tile")),
        "tiles",
    )
    moved = F.array(*[F.array(*[F.lit(x) for x in step]) for step in steps])
    partners = tiles.select(
        F.col("bits").alias("from_bits"), F.col("part").alias("from_part"), F.col("tile").alias("from_tile"), F.explode(moved).alias("step")
    ).select("*", F.zip_with("from_bits", "step", lambda a, b: a + b).alias("bits"))
    pairs = partners.join(tiles, "bits").where("from_bits != bits or from_part <= part").select("from_tile", "tile")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["from_tile"], batch["tile"]):
                a, b = linked_within(np.asarray(left, "i8").view("u8"), np.asarray(right, "i8").view("u8"), max_bits)
                if len(a):
                    yield pd.DataFrame({"a": a.view("i8"), "b": b.view("i8")})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    seed: int = 42,
    fingerprint_column: str = "fingerprint",
    component: str = "component_id",
) -> DataFrame:
    """Each row's id, SimHash fingerprint (a long) and the smallest id of its group.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and a group is
    all that links connect. Equal texts meet as one fingerprint, so a large group of copies
    costs as much as one text. A null text counts as empty; empty texts have fingerprint 0
    and are linked like any other. Rows with a null id get their group's smallest id, which
    is null only if the whole group has none; repeated rows stay repeated.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    rows = saved(df.select(F.col(id_column).alias("id"), fingerprints(text_of(text)).alias("fingerprint")), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits)).toDF("fingerprint", "component")
    known = saved(
        firsts.join(groups, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")),
        "groups",
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("smallest"))
    return rows.join(known.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint").select(
        F.col("id").alias(id_column), F.col("fingerprint").alias(fingerprint_column), F.col("smallest").alias(component)
    )


def keep_one_of_each_group(df: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``df`` without near duplicates: each group keeps its smallest id.

    Rows with a null id stay, as nothing tells them apart. Options as in ``near_duplicates``.
    """
    found = near_duplicates(df, id_column, text, **options)
    copies = found.where(F.col("component_id") < F.col(id_column)).select(F.col(id_column).alias(key := free_name(df, "copy_id"))).distinct()
    return df.join(copies, F.col(id_column) == F.col(key), "left_anti")
