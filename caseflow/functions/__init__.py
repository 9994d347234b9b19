"""Column expressions: text cleaning, instants and labels. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from caseflow.functions.labels import thousands_label
from caseflow.functions.text import (
    WHITESPACE_CLASS,
    capitalize_first,
    clean_safety_tags,
    decode_object_key,
    null_if_token,
    normalize_whitespace,
    path_suffix,
    source_file_name,
)
from caseflow.functions.time import calendar_parts, instant_text, parse_instant

__all__ = [
    "WHITESPACE_CLASS",
    "calendar_parts",
    "capitalize_first",
    "clean_safety_tags",
    "decode_object_key",
    "instant_text",
    "normalize_whitespace",
    "null_if_token",
    "parse_instant",
    "path_suffix",
    "source_file_name",
    "thousands_label",
]
