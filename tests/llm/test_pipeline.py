"""The corpus pipeline over whole small tables, odd rows included."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseflow.llm.scratch import saved
from caseflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_hand_on_documents(spark, folders, scale):
    docs = read_table(spark, folders[scale], "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folders[scale]), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS, name
        counts.append(docs.count())
    quality, lines, near, clean = counts[1:]
    assert counts[0] > quality == lines > near >= clean > counts[0] / 2
    tokens = corpus_pipeline.encode(spark, docs, folders[scale])
    assert tokens.where(~F.col("decodes")).isEmpty() and tokens.count() == clean
