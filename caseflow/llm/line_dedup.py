"""Removing runs of lines that appeared before, in any text, by winnowing.

A run counts if it holds at least ``least_words`` words. From every line on, the shortest
such run is a window; the smallest line hash of each window is kept as a fingerprint. Two
texts that share a run share all windows inside it, and so a fingerprint: texts without a
repeated fingerprint are done. In the others, every line is extended forwards and backwards
to a full run, and each run is looked up by its content. Together these runs cover every
repeated passage from its first to its last line. All steps are native expressions and
aggregates; no pairs of texts are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.quality import words_in
from caseflow.llm.scratch import free_name, saved


def _numbered_lines(text: Column) -> Column:
    """Lines that hold a word, as structs of line number, hash and number of words."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), F.xxhash64(line).alias("hash"), F.size(words_in(line)).alias("words")))
    return F.filter(lines, lambda line: line["words"] > 0)


def _lines_needed(lines: Column, least_words: int) -> Column:
    """How many of these lines, from the first on, hold ``least_words`` words; null if all hold fewer."""
    return F.aggregate(
        lines,
        F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")),
        lambda seen, line: F.when(seen["words"] >= least_words, seen).otherwise(
            F.struct((seen["lines"] + 1).alias("lines"), (seen["words"] + line["words"]).alias("words"))
        ),
        lambda seen: F.when(seen["words"] >= least_words, seen["lines"]),
    )


def _runs(lines: Column, least_words: int, forwards: bool = True) -> Column:
    """For each line, the lines of the shortest run of ``least_words`` words that starts (or ends) there."""

    def run(_: Column, i: Column) -> Column:
        if forwards:
            return F.slice(lines, i + 1, _lines_needed(F.slice(lines, i + 1, F.lit(least_words)), least_words))
        first = F.greatest(i + 2 - least_words, F.lit(1))
        needed = _lines_needed(F.reverse(F.slice(lines, first, i + 2 - first)), least_words)
        return F.slice(lines, i + 2 - needed, needed)

    return F.filter(F.transform(lines, run), lambda r: r.isNotNull())


def remove_repeated_runs(df: DataFrame, id_column: str = "doc_id", text: str = "text", least_words: int = 50, removed: str = "removed_lines") -> DataFrame:
    """``df`` without the lines of runs that appeared earlier; ``removed`` has their number.

    A run is consecutive equal lines of at least ``least_words`` words in all; lines without
    a word are skipped in the comparison and always stay. Rows are in order of id (null
    first), then of the text's hash, and lines in order of their place, so the earliest
    copy of every line stays. A text whose lines all go becomes empty; a null text stays
    null. Rows with equal id and text count as one and get the same result.
    """
    key, copy, taken = free_name(df, "_id"), free_name(df, "_copy"), free_name(df, "_taken")
    lines = saved(df.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), _numbered_lines(F.col(text)).alias("lines")), "lines")

    minima = F.transform(_runs(F.col("lines"), least_words), lambda run: F.array_min(F.transform(run, lambda line: F.struct(line["hash"], line["at"]))))
    prints = lines.select("id", "copy", F.explode(F.array_distinct(minima)).alias("print")).select("id", "copy", "print.*").distinct()
    repeated = prints.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1")
    sharing = prints.join(repeated, "hash").select("id", "copy").distinct()

    both_ways = F.concat(_runs(F.col("lines"), least_words), _runs(F.col("lines"), least_words, forwards=False))
    runs = saved(
        lines.alias("l")
        .join(sharing.alias("s"), F.col("l.id").eqNullSafe(F.col("s.id")) & (F.col("l.copy") == F.col("s.copy")), "left_semi")
        .select("id", "copy", F.explode(both_ways).alias("run"))
        .select("id", "copy", F.xxhash64(F.col("run.hash")).alias("content"), F.col("run.at").alias("at")),
        "runs",
    )
    place = F.struct("id", "copy", F.col("at")[0].alias("at"))
    # Written first, so that a run which very many documents share can be split in the join.
    firsts = saved(runs.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("content", "first"), "first_runs")
    later = (
        runs.join(firsts, "content")
        .where(place != F.col("first"))
        .select(F.col("id").alias(key), F.col("copy").alias(copy), F.explode("at").alias("at"))
        .groupBy(key, copy)
        .agg(F.collect_set("at").alias(taken))
    )

    marked = df.join(later, F.col(id_column).eqNullSafe(F.col(key)) & (F.xxhash64(text) == F.col(copy)), "left")
    all_lines = F.split(F.col(text), "\n")
    left = F.transform(
        F.array(all_lines),
        lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col(taken)), lambda at: x[at]), "\n"),
    )[0]
    return marked.select(
        *[F.when(F.col(taken).isNull(), F.col(c)).otherwise(left).alias(c) if c == text else F.col(c) for c in df.columns if c != removed],
        F.coalesce(F.size(taken), F.lit(0)).cast("long").alias(removed),
    )
