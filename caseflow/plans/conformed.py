"""Star schema with one member for each real case type and agency."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.conform import merged_names, with_merged_names
from caseflow.operators.star import denormalize
from caseflow.plans.stages import REFINED_DIR, refined_stage
from caseflow.schema import AGENCY, DIM_AGENCY, DIM_TYPE, FACT, TYPE
from caseflow.session import use_utc
from caseflow.sources.layers import read_layer, read_star, write_layer

MAPPING_DIR = "merged_names"


def conformed_star(spark: SparkSession, trusted: DataFrame, out_root: str) -> DataFrame:
    """Write the name mappings and the five star tables; returns the stored cases with their names.

    ``out_root/merged_names/<column>`` tells for every landed spelling which name it became,
    so that a surprising merge can be traced. Types and agencies are merged apart; subjects
    and safety tags stay as they are.
    """
    use_utc(spark)
    for column in (TYPE, AGENCY):
        path = posixpath.join(out_root, MAPPING_DIR, column)
        write_layer(merged_names(trusted, column), path)
        trusted = with_merged_names(trusted, read_layer(spark, path), column)
    refined_stage(spark, trusted, out_root)
    star = read_star(spark, posixpath.join(out_root, REFINED_DIR))
    return denormalize(star[FACT], star[DIM_TYPE], star[DIM_AGENCY])
