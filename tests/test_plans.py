"""Plan shapes that matter at scale, read from explain output."""

import contextlib
import io
import re

import pytest

from caseflow.plans import queries

DASHBOARD = ["count_by_type", "top_agencies", "top_agencies_every_type", "headline_kpis", "share_by_type"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", DASHBOARD)
def test_dashboard_plans_stay_in_the_jvm_and_prune_texts(spark, folders, name):
    text = plan_text(getattr(queries, name)(spark, folders["sf0.001"]))
    assert "EvalPython" not in text and "PythonUDF" not in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    case_scans = [s for s in schemas if "landing_file" in s]
    assert case_scans
    for schema in case_scans:
        for letter in ("enhanced_prompt", "enhanced_completion", "completion:", "prompt:"):
            assert letter not in schema
    assert "StringEndsWith(landing_file,.csv)" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, folders):
    text = plan_text(queries.top_agencies_every_type(spark, folders["sf0.001"]))
    assert "WindowGroupLimit" in text


def test_overall_top_k_is_a_bounded_sort(spark, folders):
    text = plan_text(queries.top_subjects(spark, folders["sf0.001"]))
    assert "TakeOrderedAndProject" in text or "WindowGroupLimit" in text
