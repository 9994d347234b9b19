"""Landing CSV files held as bytes in a table, parsed on the executors.

Each file is tokenised into records by a small per-file helper (Python's csv module,
run inside ``mapInPandas`` so files are spread over tasks); binding header names to
positions, null tokens and rejection run as Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions import null_if_token
from caseflow.functions.text import token_array
from caseflow.session import ship_with_tasks
from caseflow.schema import LANDING_COLUMNS, REQUIRED_FOR_REFRESH

ship_with_tasks(__name__)

FILE_SCHEMA = "object_key string, landed_at timestamp, header array<string>, long_records long"
RECORD_SCHEMA = "object_key string, landed_at timestamp, header array<string>, fields array<string>, long_records long"

# Records handed back to Spark in one piece.
RECORDS_AT_A_TIME = 2_000


def split_records(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Header and data records of one UTF-8 CSV file.

    A leading byte-order mark is dropped, quoted fields keep commas, line breaks and
    doubled quotes, and blank lines are skipped. Fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    text = content.decode("utf-8-sig", errors="replace")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return [], []
    return records[0], records[1:]


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["object_key", "landed_at", "header", "fields", "long_records"]
    for batch in batches:
        for key, landed, content in zip(batch["object_key"], batch["landed_at"], batch["content"]):
            header, data = split_records(bytes(content))
            long_records = sum(len(rec) > len(header) for rec in data)
            for start in range(0, len(data), RECORDS_AT_A_TIME):
                piece = data[start : start + RECORDS_AT_A_TIME]
                yield pd.DataFrame([(key, landed, header, rec, long_records) for rec in piece], columns=columns)


def csv_records(blobs: DataFrame) -> DataFrame:
    """One row per data record of each file. Every row carries its file's header and its
    file's count of records longer than the header, so files can be rejected without
    regrouping their records; this also works on a stream of files."""
    return blobs.select("object_key", "landed_at", "content").mapInPandas(_tokenize, RECORD_SCHEMA)


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [split_records(bytes(content)) for content in batch["content"]]
        yield pd.DataFrame(
            {
                "object_key": batch["object_key"],
                "landed_at": batch["landed_at"],
                "header": [header for header, _ in found],
                "long_records": [sum(len(rec) > len(header) for rec in data) for header, data in found],
            }
        )


def csv_files(blobs: DataFrame) -> DataFrame:
    """One row per file: its header and its count of records longer than the header."""
    return blobs.select("object_key", "landed_at", "content").mapInPandas(_summarize, FILE_SCHEMA)


def schema_check(files: DataFrame) -> DataFrame:
    """Per file: header, missing required columns, extra columns, over-long records and
    status ('ok' or 'rejected')."""
    required = F.array(*[F.lit(c) for c in REQUIRED_FOR_REFRESH])
    known = F.array(*[F.lit(c) for c in LANDING_COLUMNS])
    checked = files.select(
        "object_key",
        "landed_at",
        "header",
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_required"),
        F.filter("header", lambda c: ~F.array_contains(known, c)).alias("extra_columns"),
        "long_records",
    )
    ok = (F.size("missing_required") == 0) & (F.col("long_records") == 0)
    return checked.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files with a record longer than the header, with the reason."""
    return files.where(F.col("long_records") > 0).select(
        "object_key",
        "landed_at",
        F.format_string("%d record(s) longer than the header", "long_records").alias("reason"),
    )


def landing_rows_from_records(records: DataFrame, keep_landed_at: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Data records of accepted files bound to the nine landing columns by header name.

    Absent columns are null, extra columns dropped unless named in ``extra``, short records
    padded with null, and null tokens become null. Files with an over-long record are left
    out whole.
    """
    accepted = records.where(F.col("long_records") == 0)
    tokens = token_array()

    def field(name: str):
        pos = F.array_position("header", F.lit(name)).cast("int")
        return null_if_token(F.when(pos > 0, F.try_element_at("fields", pos)), tokens)

    landed = ["landed_at"] if keep_landed_at else []
    return accepted.select(
        F.col("object_key").alias("landing_file"), *landed, *[field(c).alias(c) for c in (*LANDING_COLUMNS, *extra)]
    )
