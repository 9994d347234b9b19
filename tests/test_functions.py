"""Scalar expressions against their stated rules and against Python's string methods."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions import (
    capitalize_first,
    clean_safety_tags,
    decode_object_key,
    normalize_whitespace,
    null_if_token,
    path_suffix,
    source_file_name,
    thousands_label,
)
from caseflow.functions.time import calendar_parts, format_run_instant, instant_text, parse_instant
from caseflow.schema import NULL_TOKENS

SAFETY_CASES = [
    (None, "none"),
    ("", "none"),
    ("   ", "none"),
    ("[]", "none"),
    ("[ ]", "none"),
    ("['']", "none"),
    ("nan", "none"),
    ("  nan\t", "none"),
    (" NaN ", "NaN"),
    ("['nan']", "nan"),
    ('["pii"]', "pii"),
    ("['pii', 'hate']", "pii, hate"),
    ('["pii","hate"]', "pii,hate"),
    ("['hate', 'pii']", "hate, pii"),
    ("['', '']", ","),
    ("\xa0[x]\t", "x"),
]

TEXT_CASES = [
    (None, None, None),
    ("   ", "", ""),
    ("\t a \n\n b\xa0", "a b", "A b"),
    ("a\x1fb", "a b", "A b"),
    ("a​b", "a​b", "A​b"),
    ("dENÚNCIA", "dENÚNCIA", "Denúncia"),
    ("ACESSO À INFORMAÇÃO", "ACESSO À INFORMAÇÃO", "Acesso à informação"),
    ("1ABC", "1ABC", "1abc"),
    ("ßa", "ßa", "Ssa"),
    ("　Sugestão \r\n", "Sugestão", "Sugestão"),
]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_safety_tags(spark):
    df = one_column(spark, [c[0] for c in SAFETY_CASES])
    got = [r[0] for r in df.select(clean_safety_tags("v")).collect()]
    assert got == [c[1] for c in SAFETY_CASES]


def test_whitespace_then_capitalisation(spark):
    df = one_column(spark, [c[0] for c in TEXT_CASES])
    rows = df.select(normalize_whitespace("v").alias("n")).select("n", capitalize_first("n")).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in TEXT_CASES]


def test_null_tokens_are_exact(spark):
    values = list(NULL_TOKENS) + [" nan ", "Nan", "NONE", "x", None]
    got = [r[0] for r in one_column(spark, values).select(null_if_token("v")).collect()]
    assert got == [None] * len(NULL_TOKENS) + [" nan ", "Nan", "NONE", "x", None]


# Python's str.isspace() characters, which the whitespace class must match exactly.
PY_WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_whitespace_class_is_python_isspace(spark):
    assert len(PY_WHITESPACE) == 29
    probe = PY_WHITESPACE + ["​", "﻿", "a", "_"]
    got = [r[0] for r in one_column(spark, [f"x{c}y" for c in probe]).select(normalize_whitespace("v")).collect()]
    assert got == ["x y"] * 29 + ["x​y", "x﻿y", "xay", "x_y"]


latin = st.text(
    alphabet=st.sampled_from(list("aeiouAEIOUçÇãÃéÉêÊíÍóÓôÔúÚàÀbcdxyzBCDXYZ 0123456789-,.") + PY_WHITESPACE),
    max_size=24,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_cleaning_agrees_with_python(spark, values):
    rows = (
        one_column(spark, values)
        .select(normalize_whitespace("v").alias("n"))
        .select("n", capitalize_first("n"), normalize_whitespace("n"))
        .collect()
    )
    for value, (n, cap, twice) in zip(values, rows):
        expected = re.sub(r"\s+", " ", value.strip())
        assert n == expected
        assert cap == expected.capitalize()
        assert twice == n


def test_thousands_label(spark):
    df = spark.createDataFrame([(n,) for n in (0, 999, 8203, 1234567)], "n long")
    assert [r[0] for r in df.select(thousands_label("n")).collect()] == ["0", "999", "8.203", "1.234.567"]


def test_instants_and_calendar(spark):
    df = one_column(
        spark,
        ["2026-05-07T04:31:31.426379+00:00", "2026-05-07T04:31:31+00:00", "2026-05-07T23:30:00-03:00", "garbage"],
    )
    ts = df.select(parse_instant("v").alias("t"))
    rows = ts.select(instant_text("t"), *calendar_parts("t").values()).collect()
    assert tuple(rows[0]) == ("2026-05-07T04:31:31.426379+00:00", 2026, 5, 7, 5)
    assert rows[1][0] == "2026-05-07T04:31:31.000000+00:00"
    assert tuple(rows[2]) == ("2026-05-08T02:30:00.000000+00:00", 2026, 5, 8, 6)
    assert tuple(rows[3]) == (None, None, None, None, None)
    assert format_run_instant("2026-05-07T01:31:31.426379-03:00") == "2026-05-07T04:31:31.426379+00:00"


@pytest.mark.parametrize(
    "key,name,suffix",
    [
        ("entrada/2026/01/02/a+b c%.csv", "a+b c%.csv", "csv"),
        ("x.CSV", "x.CSV", "CSV"),
        ("pasta/", "", ""),
        ("sem_ponto", "sem_ponto", ""),
        ("a.csv.tmp", "a.csv.tmp", "tmp"),
    ],
)
def test_key_parts(spark, key, name, suffix):
    row = one_column(spark, [key]).select(source_file_name("v"), path_suffix("v")).first()
    assert tuple(row) == (name, suffix)


def test_decode_object_key(spark):
    values = ["a+b%2Bc.csv", "%C3%93rg%C3%A3o.csv", "bad%ZZ.csv"]
    got = [r[0] for r in one_column(spark, values).select(decode_object_key("v")).collect()]
    assert got == ["a b+c.csv", "Órgão.csv", None]
