"""Session settings and shared storage used by the jobs."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Instants are written as UTC text and calendar parts are taken in UTC, so every job
    sets this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it, so the data
    survives the loss of any executor. The setting is read from the session. Only a
    session with a local master that lacks it gets a fresh folder of its own (all its
    executors share that machine); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
        if not root and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-"))
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return posixpath.join(shared_root(spark), "caseflow", f"{purpose}-{uuid.uuid4().hex}")


def saved_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate to a fresh folder below the shared root and read it back.

    Later steps reread it instead of computing it again, also after executors are lost,
    and the join planner knows its size. Nothing is cached by input path, so the next
    query sees files that other writers have added meanwhile.
    """
    path = posixpath.join(new_work_dir(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of a module to Python workers by value.

    Pandas UDFs and ``mapInPandas`` helpers then run on executors where this package is
    not installed; the libraries they import (pandas, the standard library) are still
    imported there by name.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def row_bytes(df: DataFrame) -> Column:
    """Bytes a row of ``df`` takes: text columns by their UTF-8 length, others 8."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    sizes = [
        F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    total = F.lit(0)
    for size in sizes:
        total = total + size
    return total


def broadcast_within(df: DataFrame, size_of_row: Column, max_bytes: int) -> DataFrame:
    """Mark a small side for broadcast when its measured size is at most ``max_bytes``.

    ``size_of_row`` summed over the rows gives the size; above the bound the frame is
    returned unmarked and the join shuffles. Nothing is cached.
    """
    from pyspark.sql import functions as F

    size = df.agg(F.sum(size_of_row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
