"""Raw and trusted layer transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import (
    capitalize_first,
    clean_safety_tags,
    instant_text,
    normalize_whitespace,
    null_if_token,
    source_file_name,
)
from caseflow.functions.text import token_array
from caseflow.functions.time import format_run_instant
from caseflow.schema import (
    CLEANED_TEXT_COLUMNS,
    INGESTED_AT,
    LANDING_COLUMNS,
    PROMPT_TAGS,
    PROMPT_TAGS_CLEAN,
    RAW_COLUMNS,
    RESPONSE_TAGS,
    RESPONSE_TAGS_CLEAN,
    SOURCE_FILE,
    TRANSFORMED_AT,
    TRUSTED_COLUMNS,
    TYPE,
)


class MissingColumnsError(ValueError):
    """A stage input lacks columns the stage needs."""


def require_columns(df: DataFrame, required: tuple[str, ...] | list[str], stage: str) -> None:
    """Fail before any work with the names of the missing required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{stage}: missing required columns {missing}")


def instant_literal(ts: str) -> Column:
    """A fixed run instant, given as ISO text, in the layer's text format."""
    return F.lit(format_run_instant(ts))


def null_tokens_to_null(df: DataFrame, columns=LANDING_COLUMNS) -> DataFrame:
    """Turn CSV null tokens into null in the landing columns present."""
    present = [c for c in columns if c in df.columns]
    tokens = token_array()
    return df.withColumns({c: null_if_token(c, tokens) for c in present})


def add_lineage(df: DataFrame, ingested_at: Column, source_key: str = "landing_file") -> DataFrame:
    """Add _ingested_at (the run or landing instant as text) and _source_file."""
    return df.withColumns({INGESTED_AT: ingested_at, SOURCE_FILE: source_file_name(source_key)})


def add_clean_tags(df: DataFrame) -> DataFrame:
    """Add <tag column>_clean for each safety tag column present; originals are kept."""
    pairs = ((PROMPT_TAGS, PROMPT_TAGS_CLEAN), (RESPONSE_TAGS, RESPONSE_TAGS_CLEAN))
    return df.withColumns({clean: clean_safety_tags(raw) for raw, clean in pairs if raw in df.columns})


def to_raw(landing: DataFrame, ingested_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landing rows to raw-layer rows: null tokens, lineage and clean tags, in layer order.

    Absent optional landing columns are null; the type column is required. ``keep``
    names extra input columns to place before the layer columns. One projection.
    """
    require_columns(landing, [TYPE], "raw layer")
    tokens = token_array()
    layer = {
        c: null_if_token(c, tokens) if c in landing.columns else F.lit(None).cast("string")
        for c in LANDING_COLUMNS
    }
    layer[INGESTED_AT] = ingested_at
    layer[SOURCE_FILE] = source_file_name("landing_file")
    layer[PROMPT_TAGS_CLEAN] = clean_safety_tags(layer[PROMPT_TAGS])
    layer[RESPONSE_TAGS_CLEAN] = clean_safety_tags(layer[RESPONSE_TAGS])
    return landing.select(*keep, *[layer[c].alias(c) for c in RAW_COLUMNS])


def raw_at_run(landing: DataFrame, run_ts: str) -> DataFrame:
    """Raw rows stamped with one run instant, as the batch raw stage writes them."""
    return to_raw(landing, instant_literal(run_ts))


def raw_at_landing(landing: DataFrame) -> DataFrame:
    """Raw rows stamped with their file version's landing instant, keyed by landing_file."""
    return to_raw(landing, instant_text("landed_at"), keep=("landing_file",))


def clean_text(df: DataFrame) -> DataFrame:
    """Whitespace cleaning of subject, agency and type, then type capitalisation."""
    present = [c for c in CLEANED_TEXT_COLUMNS if c in df.columns]
    cleaned = df.withColumns({c: normalize_whitespace(c) for c in present})
    return cleaned.withColumn(TYPE, capitalize_first(TYPE))


def to_trusted(raw: DataFrame, transform_ts: str) -> DataFrame:
    """Raw rows to trusted rows: cleaned text, raw tag lists dropped, stamped.

    Whitespace is cleaned before the type is capitalised. Columns outside the raw layer
    pass through after the trusted columns. One projection.
    """
    require_columns(raw, [TYPE], "trusted layer")
    layer = {c: F.col(c) for c in raw.columns if c not in (PROMPT_TAGS, RESPONSE_TAGS)}
    for c in CLEANED_TEXT_COLUMNS:
        if c in layer:
            layer[c] = normalize_whitespace(c)
    layer[TYPE] = capitalize_first(layer[TYPE])
    layer[TRANSFORMED_AT] = instant_literal(transform_ts)
    missing = [c for c in TRUSTED_COLUMNS if c not in layer]
    if missing:
        raise MissingColumnsError(f"trusted layer: missing raw columns {missing}")
    extra = [c for c in layer if c not in TRUSTED_COLUMNS]
    return raw.select(*[layer[c].alias(c) for c in TRUSTED_COLUMNS], *[layer[c].alias(c) for c in extra])
