"""From raw documents to token ids: filter, remove repeats, decontaminate and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from caseflow.llm.scratch import saved
from caseflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs).where("kept").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has."""
    found = line_dedup.remove_repeated_runs(docs, least_words=50)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=2, seed=42).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    return decontamination.mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window_words=13).where("not contaminated").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit numbers."""
    found = byte_bpe.encode_and_decode(docs)
    return found.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("decodes"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
