"""Earlier replies to similar letters, as drafts for letters that still wait for an answer."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schema import AGENCY, COMPLETION, SUBJECT
from caseflow.session import saved_table, ship_with_tasks

ship_with_tasks(__name__)

LETTER = [AGENCY, SUBJECT, "prompt"]
FOUND_SCHEMA = f"{AGENCY} string, {SUBJECT} string, prompt string, precedent_prompt string, precedent_reply string, similarity double"


def closest_letters(rows: pd.DataFrame, drafts: int) -> pd.DataFrame:
    """The answered letters among ``rows`` that share most words with each open one.

    ``words`` are numbers that only letters to compare have in common.
    """
    is_open = rows[COMPLETION].isna()
    # In this order, the place of an answered letter settles ties.
    answered = rows[~is_open].sort_values(["prompt", COMPLETION], ignore_index=True)
    sizes = answered["words"].map(len).to_numpy(dtype=np.int64)
    words = np.concatenate([np.empty(0, np.int64), *answered["words"]])
    by_word = np.argsort(words, kind="stable")
    words, letter = words[by_word], np.repeat(np.arange(len(answered)), sizes)[by_word]
    found = []
    for row in rows[is_open].itertuples(index=False):
        ranges = zip(np.searchsorted(words, row.words), np.searchsorted(words, row.words, "right"))
        near, shared = np.unique(np.concatenate([letter[start:stop] for start, stop in ranges]), return_counts=True)
        similarity = shared / (sizes[near] + len(row.words) - shared)
        for best in np.lexsort((near, -similarity))[:drafts]:
            other = answered.loc[near[best]]
            found.append((*(getattr(row, c) for c in LETTER), other["prompt"], other[COMPLETION], similarity[best]))
    return pd.DataFrame(found, columns=[*LETTER, "precedent_prompt", "precedent_reply", "similarity"])


def reply_precedents(trusted: DataFrame, drafts: int = 3, tile_rows: int = 5000, min_length: int = 4) -> DataFrame:
    """For each open letter, the ``drafts`` answered ones to the same agency on the same subject that are most similar.

    Similarity is the share of distinct words of ``min_length`` letters or more that two
    letters have in common; letters without a common word are no precedents. Ties go by the
    text of the letter, then of the reply.

    Letters are compared in tiles of about ``tile_rows`` open and as many answered ones, so an
    agency with a third of all letters is spread over many tasks. Small groups share a task.
    """
    comparable = trusted.where(F.col(AGENCY).isNotNull() & F.col("prompt").isNotNull() & (F.col(SUBJECT) != ""))
    words = F.filter(F.split(F.lower("prompt"), r"[^\p{L}\p{M}]+"), lambda w: F.length(w) >= min_length)
    hashed = F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))
    letters = saved_table(comparable.select(*LETTER, COMPLETION).distinct().withColumn("words", hashed).where(F.size("words") > 0), "letters")

    # Written first, so that the letters of a large group can be split in the join.
    tiles = lambda letters: F.ceil(letters / tile_rows)
    sizes = letters.groupBy(AGENCY, SUBJECT).agg(F.count_if(F.col(COMPLETION).isNull()).alias("open"), F.count(COMPLETION).alias("answered"))
    sizes = saved_table(sizes.where("open > 0 and answered > 0").withColumns({"rows": tiles(F.col("open")), "columns": tiles(F.col("answered"))}), "letter_groups")
    moved = sizes.agg(F.sum(F.col("open") * F.col("columns") + F.col("answered") * F.col("rows"))).first()[0] or 0
    tasks = 1 + 5 * moved // tile_rows

    # An open letter has a row of tiles and goes to all its columns; an answered one, the other way round.
    is_open = F.col(COMPLETION).isNull()
    own = F.pmod(F.xxhash64("prompt", COMPLETION), F.when(is_open, F.col("rows")).otherwise(F.col("columns")))
    others = F.sequence(F.lit(1), F.when(is_open, F.col("columns")).otherwise(F.col("rows")))
    placed = letters.join(sizes, [AGENCY, SUBJECT]).select(*LETTER, COMPLETION, "words", (own + 1).alias("own"), F.explode(others).alias("other"))
    row, column = F.when(is_open, F.col("own")).otherwise(F.col("other")), F.when(is_open, F.col("other")).otherwise(F.col("own"))
    placed = placed.withColumn("tile", F.xxhash64(AGENCY, SUBJECT, row, column))
    placed = placed.select(*LETTER, COMPLETION, F.transform("words", lambda w: F.xxhash64("tile", w)).alias("words"), F.pmod("tile", F.lit(tasks)).alias("task"))
    found = placed.groupBy("task").applyInPandas(lambda rows: closest_letters(rows, drafts), FOUND_SCHEMA)

    order = Window.partitionBy(*LETTER).orderBy(F.desc("similarity"), "precedent_prompt", "precedent_reply")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= drafts)
    return ranked.select(*LETTER, "rank", "precedent_prompt", "precedent_reply", "similarity")
