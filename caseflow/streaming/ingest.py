"""Streaming ingest of landing files and running counts over what was ingested.

Every query here runs with a checkpoint, so a restart resumes where the last committed
micro-batch ended: no file is read twice and no row is counted twice.

Sources:

* ``landing_row_stream``: files of landing rows (Parquet, one file per landed file
  version, columns landing_file, landed_at and the nine landing columns);
* ``landing_csv_stream``: the landing CSV files themselves; the file path is the
  landing key and the file modification time the landing instant.

The file source remembers every path it has read, so a file rewritten in place adds
nothing; ``maxFileAge`` is set high enough that this memory is never purged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from caseflow.functions import instant_text, normalize_whitespace, capitalize_first
from caseflow.operators.layers import to_raw
from caseflow.schema import LANDING_COLUMNS, RAW_COLUMNS, TYPE
from caseflow.sources import csv_bytes
from caseflow.sources.landing import is_csv_key

LANDING_ROW_SCHEMA = StructType(
    [StructField("landing_file", StringType()), StructField("landed_at", TimestampType())]
    + [StructField(c, StringType()) for c in LANDING_COLUMNS]
)
LANDING_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in LANDING_COLUMNS])
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Seen-file memory of the file source; a rewrite of a path read this long ago is still
# recognised.
SEEN_FILE_MEMORY = "36500d"


def landing_row_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing rows from Parquet files, in file arrival order."""
    reader = (
        spark.readStream.schema(LANDING_ROW_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", SEEN_FILE_MEMORY)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def landing_csv_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing rows from the '.csv' files below ``landing_dir``.

    Columns bind by the declared landing order and each file's header must match it:
    a file with a different header fails the micro-batch instead of loading values into
    the wrong columns (``landing_bytes_stream`` binds each file by its own header).
    Quoted fields may hold commas, line breaks and doubled quotes. landing_file is the
    path below ``landing_dir`` (percent-decoded) and landed_at the file's modification
    time.
    """
    reader = (
        spark.readStream.schema(LANDING_CSV_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", SEEN_FILE_MEMORY)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.csv(landing_dir)
    return rows.select(
        key_below(F.col("_metadata.file_path"), landing_dir).alias("landing_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *LANDING_COLUMNS,
    )


def key_below(file_path, root: str, encoded: bool = True):
    """The part of a file path below ``root``; of a URI, percent-decoded ('+' stays '+')."""
    marker = "/" + root.split("://", 1)[-1].split(":", 1)[-1].strip("/") + "/"
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))) if encoded else file_path
    return F.substr(decoded, F.instr(decoded, F.lit(marker)) + F.lit(len(marker)))


def landing_bytes_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing rows from the '.csv' files below ``landing_dir``, read whole.

    Each file is parsed by its own header (any column order, missing or extra columns),
    a leading byte-order mark is dropped, and a file with a record longer than its
    header is left out whole. landing_file and landed_at are as in ``landing_csv_stream``.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", SEEN_FILE_MEMORY)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(landing_dir).select(
        key_below(F.col("path"), landing_dir, encoded=False).alias("object_key"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )
    return csv_bytes.landing_rows_from_records(csv_bytes.csv_records(files), keep_landed_at=True)


def ingested_rows(landing: DataFrame) -> DataFrame:
    """Landing rows of '.csv' keys as raw-layer rows stamped with their landing instant.

    Stateless, so it runs in every micro-batch with no state to keep.
    """
    csv = landing.where(is_csv_key("landing_file"))
    return to_raw(csv, instant_text("landed_at"), keep=("landing_file", "landed_at"))


def start_raw_sink(rows: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append ingested raw rows to a Parquet directory of their own.

    The file sink commits each micro-batch in its log; batch readers of ``out_dir`` see
    only committed files, and a replayed batch is not written twice.
    """
    writer = (
        rows.select(*RAW_COLUMNS, "landing_file", "landed_at")
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


RAW_SINK_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_COLUMNS]
    + [StructField("landing_file", StringType()), StructField("landed_at", TimestampType())]
)


def raw_table_stream(spark: SparkSession, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows the raw sink committed, read through the sink's log, so
    downstream aggregates see exactly what was ingested, once."""
    reader = spark.readStream.schema(RAW_SINK_SCHEMA).option("maxFileAge", SEEN_FILE_MEMORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(out_dir)


def read_raw_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the streaming raw sink, read through its log."""
    return spark.read.parquet(out_dir).select(*RAW_COLUMNS)


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands every micro-batch the whole result; replacing the snapshot
        # makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(path)

    return write


def start_snapshot(
    aggregated: DataFrame, snapshot_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and keep its latest result as Parquet."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(snapshot_dir))
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def type_counts(ingested: DataFrame) -> DataFrame:
    """Running cases per cleaned type (null is its own group)."""
    clean = capitalize_first(normalize_whitespace(TYPE))
    return ingested.groupBy(clean.alias(TYPE)).agg(F.count(F.lit(1)).alias("cases"))


def hourly_file_counts(ingested: DataFrame) -> DataFrame:
    """Running cases per (hour window of landing time, landing file).

    Streaming aggregates cannot count distinct values, so the state keeps one row per
    file version and hour; ``hourly_ingest_counts`` rolls it up. No watermark: every row
    counts, whatever its delay.
    """
    return ingested.groupBy(F.window("landed_at", "1 hour").alias("w"), "landing_file").agg(
        F.count(F.lit(1)).alias("cases")
    )


def hourly_ingest_counts(per_file: DataFrame) -> DataFrame:
    """Files and cases per hour window from the per-file running counts."""
    out = per_file.groupBy("w").agg(
        F.count_distinct("landing_file").alias("files"), F.sum("cases").alias("cases")
    )
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "files", F.col("cases").cast("long")
    )


def null_count_state(ingested: DataFrame) -> DataFrame:
    """Running row count and null count of every raw column, in one aggregate."""
    return ingested.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS]
    )


def null_counts_long(state: DataFrame) -> DataFrame:
    """Running null counts as (column_name, rows, nulls)."""
    return state.unpivot(["_rows"], list(RAW_COLUMNS), "column_name", "nulls").select(
        "column_name", F.col("_rows").alias("rows"), "nulls"
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
