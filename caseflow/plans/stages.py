"""Batch stages: landing rows to raw layer, raw to trusted, trusted to star.

Each stage reads its input, writes its own output directory and returns what it wrote,
read back. The end-to-end refresh runs them in order and stops at the first failure.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.time import format_run_instant
from caseflow.operators.layers import raw_at_run, require_columns, to_trusted
from caseflow.operators.profile import (
    RAW_REPORT_SECTIONS,
    TRUSTED_REPORT_SECTIONS,
    raw_quality_report,
    report_document,
    trusted_quality_report,
)
from caseflow.operators.star import MAX_DIMENSION_BYTES, build_dimensions, build_fact, star_row_counts
from caseflow.schema import DIM_AGENCY, DIM_SAFETY, DIM_TIME, DIM_TYPE, FACT, TYPE
from caseflow.session import row_bytes, use_utc
from caseflow.sources.landing_csv import read_landing_csv
from caseflow.sources.layers import read_layer, read_star, write_json_document, write_layer

log = logging.getLogger(__name__)

RAW_DIR = "raw"
RAW_REPORT_DIR = "raw_quality_report"
TRUSTED_DIR = "trusted"
TRUSTED_REPORT_DIR = "trusted_quality_report"
REFINED_DIR = "refined"


class StageFailed(RuntimeError):
    """A stage of the refresh failed; later stages did not run."""


def raw_stage(spark: SparkSession, landing: DataFrame, out_root: str, run_ts: str) -> DataFrame:
    """Landing rows to the raw layer under ``out_root/raw``, with a quality report under
    ``out_root/raw_quality_report``.

    The type column is checked first. The report is profiled from the written layer, so
    the landing rows are read once; a failing report is logged and never fails the run.
    """
    use_utc(spark)
    require_columns(landing, [TYPE], "raw stage")
    raw_path = posixpath.join(out_root, RAW_DIR)
    write_layer(raw_at_run(landing, run_ts), raw_path)
    raw = read_layer(spark, raw_path)
    _write_report(raw_quality_report, raw, run_ts, RAW_REPORT_SECTIONS, posixpath.join(out_root, RAW_REPORT_DIR))
    return raw


def _write_report(profile, layer: DataFrame, run_ts: str, sections: tuple[str, ...], path: str) -> None:
    """Profile a written layer into one JSON document; a failure is logged, as reports are advisory."""
    try:
        write_json_document(report_document(profile(layer, format_run_instant(run_ts)), sections), path)
    except Exception:
        log.exception("quality report failed for %s; the layer itself was written", path)


def trusted_stage(spark: SparkSession, raw: DataFrame, out_root: str, transform_ts: str) -> DataFrame:
    """Raw layer to the trusted layer under ``out_root/trusted``, with a quality report
    under ``out_root/trusted_quality_report``."""
    use_utc(spark)
    path = posixpath.join(out_root, TRUSTED_DIR)
    write_layer(to_trusted(raw, transform_ts), path)
    trusted = read_layer(spark, path)
    _write_report(trusted_quality_report, trusted, transform_ts, TRUSTED_REPORT_SECTIONS, posixpath.join(out_root, TRUSTED_REPORT_DIR))
    return trusted


def measured_dimension(spark: SparkSession, path: str) -> DataFrame:
    """A written dimension, marked for broadcast when its measured size is within
    MAX_DIMENSION_BYTES. Nothing is cached, and any cache of the path is refreshed, so a
    rerun into the same folder never sees the previous run's members."""
    spark.catalog.refreshByPath(path)
    dim = read_layer(spark, path)
    size = dim.agg(F.sum(row_bytes(dim))).first()[0] or 0
    return F.broadcast(dim) if size <= MAX_DIMENSION_BYTES else dim


def refined_stage(spark: SparkSession, trusted: DataFrame, out_root: str, method: str = "auto") -> DataFrame:
    """Trusted layer to the star schema under ``out_root/refined``; returns the fact.

    Dimensions are written first and read back; each is measured and broadcast to the
    fact joins within MAX_DIMENSION_BYTES, and joined by a shuffle beyond.
    """
    use_utc(spark)
    root = posixpath.join(out_root, REFINED_DIR)
    dims = build_dimensions(trusted, method=method, measure=False)
    for name in (DIM_TYPE, DIM_AGENCY, DIM_SAFETY, DIM_TIME):
        write_layer(dims[name], posixpath.join(root, name))
    written = {name: measured_dimension(spark, posixpath.join(root, name)) for name in dims}
    write_layer(build_fact(trusted, written), posixpath.join(root, FACT))
    # Counts of written Parquet tables come from file footers, not a rescan.
    for row in refined_row_counts(spark, out_root).collect():
        log.info("refined stage wrote %s: %d rows", row["table_name"], row["row_count"])
    return read_layer(spark, posixpath.join(root, FACT))


def refined_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Row counts of the five star tables as written."""
    return star_row_counts(read_star(spark, posixpath.join(out_root, REFINED_DIR)))


def end_to_end_refresh(
    spark: SparkSession, landing: DataFrame, out_root: str, run_ts: str, transform_ts: str
) -> DataFrame:
    """Raw, trusted and refined stages in order, each in its own directory; a stage runs
    only when the previous one succeeded. Returns the star row counts."""
    stages = (
        ("raw", lambda _: raw_stage(spark, landing, out_root, run_ts)),
        ("trusted", lambda raw: trusted_stage(spark, raw, out_root, transform_ts)),
        ("refined", lambda trusted: refined_stage(spark, trusted, out_root)),
    )
    result = None
    for name, run in stages:
        try:
            result = run(result)
        except Exception as exc:
            raise StageFailed(f"{name} stage failed; later stages were not run") from exc
    return refined_row_counts(spark, out_root)


def refresh_from_csv(
    spark: SparkSession, csv_path: str, out_root: str, run_ts: str, transform_ts: str
) -> DataFrame:
    """The end-to-end refresh fed by landing CSV files read in batch."""
    return end_to_end_refresh(spark, read_landing_csv(spark, csv_path), out_root, run_ts, transform_ts)
