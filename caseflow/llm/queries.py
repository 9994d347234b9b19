"""The corpus operators applied to the tables of a folder, with their production parameters."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, decontamination, hard_negatives, html_text, line_dedup, quality, sharding, simhash, substring_dedup, token_orc, toxicity, warc_zip, whitening
from caseflow.llm.scratch import saved
from caseflow.llm.vectors import whole_entries
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that appeared in an earlier line."""
    return line_dedup.remove_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"), least_words=50)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint (16 hex digits) and its group's smallest doc_id."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2, seed=42)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the counts and distances of the quality rules and whether it is kept."""
    return quality.judge_quality(read_table(spark, folder, "documents"), keep=["doc_id"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it benchmark items cover, and which ones."""
    found = decontamination.mark_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window_words=13)
    items = F.array_distinct(F.transform("benchmark_spans", lambda s: s["item_id"].cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt at random into 40 shards whose row counts differ by one at most.

    Whole texts move; size and checksum are those of the text that arrived in the shard.
    """
    placed = sharding.shuffle_into_shards(read_table(spark, folder, "documents").select("doc_id", "text"), shards=40)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select("doc_id", (F.length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, place, number and checksum of its token ids, as read from ORC files."""
    path = posixpath.join(new_work_dir(spark, "corpus"), "token_ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_orc.write_token_ids(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    tokens = token_orc.read_token_ids(spark, path)
    summed = tokens.select("doc_id", "part", F.size("ids").cast("long").alias("n_tokens"), token_orc.ids_crc32(F.col("ids")).alias("ids_crc32"))
    summed = saved(summed, "token_counts")  # so that the files are read once
    return token_orc.with_starts(summed).select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the number and digest of its byte-level BPE ids and of the bytes they decode to."""
    found = byte_bpe.encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"))

    def digest(column: str) -> Column:
        return F.sha2(F.col(column), 256).alias(f"{column}_sha256")

    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), digest("ids"), digest("decoded"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from WARC archives packed into ZIP files."""
    path = posixpath.join(new_work_dir(spark, "corpus"), "warc")
    records = warc_zip.read_archives(warc_zip.write_archives(read_table(spark, folder, "pages"), path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score by a model that never saw the labels of held-out ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector projected on the four leading components of the distinct vectors, with unit variance.

    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = read_table(spark, folder, "embeddings").select("vec_id", whole_entries("embedding").alias("vector")).dropna(subset=["vector"])
    rows = saved(rows, "vectors")
    model = whitening.fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if len(model.variances) else F.array().cast("array<double>")
    found = rows.select("vec_id", whitening.whiten("vector", model).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words, how many an earlier document's 13-word windows cover, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = substring_dedup.remove_repeated_windows(docs, window=13)
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and each of its five closest of the same label, the five hardest negatives.

    The labels of every seventh vector are moved on by one, as a labelling error would.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select("vec_id", moved.alias("label"), whole_entries("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0, "vec_id")
