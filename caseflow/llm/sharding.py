"""A uniform shuffle into shards of exact sizes, by a drawn communication matrix.

How many rows each source sends to each shard in a uniform shuffle follows a multivariate
hypergeometric law. The matrix of these numbers is drawn first, from row counts alone. Then
each source orders its rows at random and deals them out by its line of the matrix, and
each shard orders what it got at random again. Apart from the small matrix, everything is
native expressions and windows over parts of bounded size.
"""

from __future__ import annotations

import random
from itertools import accumulate
from math import exp, lgamma

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.scratch import free_name

#: Rows that one task orders at a time, about.
PART_ROWS = 1_000_000


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without return from good and bad ones, are good.

    Inverts the distribution outwards from its mode, for populations of any size.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))

    def choose(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    up = down = exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left, above, below = rng.random() - up, mode, mode
    while left >= 0 and (above < high or below > low):
        if above < high:
            up *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1))
            above += 1
            left -= up
            if left < 0:
                return above
        if below > low:
            down *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left < 0:
                return below
    return mode


def communication_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; both lists of sizes have the same sum."""
    rng, left, matrix = random.Random(seed), list(shards), []
    for rows in sources:
        line, others = [], sum(left)
        for shard, room in enumerate(left):
            others -= room
            line.append(draw_hypergeometric(rng, room, others, rows))
            rows -= line[-1]
            left[shard] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot", sources: int | None = None) -> DataFrame:
    """Add to each row its shard (from 0) and its slot in it (from 0, without gaps).

    Every assignment of rows to slots is equally likely, and shard sizes differ by one row
    at most. The seed, the rows and ``sources`` decide alone, so a lost task gets the same
    result again; equal rows may trade places. ``sources`` is the number of parts that the
    rows are dealt out from, by default one for each shuffle partition or million rows.
    Null values are values like any other; with fewer rows than shards some stay empty.
    """
    spark, columns = df.sparkSession, [c for c in df.columns if c not in (shard, slot)]
    rows = df.count()
    sources = sources or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // PART_ROWS))
    source, first, second, order, place = (free_name(df, name) for name in ("_source", "_first", "_second", "_rank", "_place"))

    def key(purpose: str):
        return F.xxhash64(F.lit(f"{purpose} {seed}"), *columns)

    # All hashes are taken before rows move, so that counting rows later moves numbers only.
    hashes = [F.pmod(key("source"), F.lit(sources)).cast("int").alias(source), key("first order").alias(first), key("second order").alias(second)]
    keyed = df.select(*columns, *hashes)
    counts = dict(keyed.groupBy(source).count().collect())
    sizes = [rows // shards + (i < rows % shards) for i in range(shards)]
    matrix = communication_matrix([counts.get(i, 0) for i in range(sources)], sizes, seed)
    lines = ";".join(",".join(map(str, accumulate(line))) for line in matrix)
    ends = spark.range(1).select(F.posexplode(F.split(F.lit(lines), ";")).alias(source, "line")).select(source, F.split("line", ",").cast("array<long>").alias(place))

    local = keyed.withColumn(order, F.row_number().over(Window.partitionBy(source).orderBy(first, second)))
    sent = local.join(F.broadcast(ends), source).withColumn(shard, F.size(F.filter(place, lambda end: end < F.col(order)))).drop(source, first, order, place)

    parts = max(1, -(-sources // shards))
    sent = sent.withColumn(source, F.pmod(F.col(second), F.lit(parts)).cast("int"))
    before = Window.partitionBy(shard).orderBy(source).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sent.groupBy(shard, source).count().select(shard, source, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(place))
    placed = sent.withColumn(slot, F.row_number().over(Window.partitionBy(shard, source).orderBy(second)))
    return placed.join(F.broadcast(offsets), [shard, source]).select(*columns, shard, (F.col(slot) - 1 + F.col(place)).cast("long").alias(slot))
