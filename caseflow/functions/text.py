"""Text expressions for case records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.schema import NULL_TOKENS

# The 29 code points Python's str.isspace() accepts: separators (Z), the C0 controls
# 0x09-0x0D and 0x1C-0x1F, and NEL. Spark's trim and \s cover only part of them.
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

_STRIP_ENDS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The null tokens as one array literal, to share across many columns."""
    return F.array(*[F.lit(t) for t in tokens])


def null_if_token(c: str | Column, tokens: tuple[str, ...] | Column = NULL_TOKENS) -> Column:
    """Null when the value equals one of the CSV null tokens exactly, else the value.

    ``tokens`` may be a prepared ``token_array`` when many columns are cleaned at once.
    """
    c = _col(c)
    listed = tokens if isinstance(tokens, Column) else token_array(tokens)
    return F.when(~F.array_contains(listed, c), c)


def strip_whitespace(c: str | Column) -> Column:
    """Remove Unicode whitespace at both ends; inner whitespace is kept."""
    return F.regexp_replace(_col(c), _STRIP_ENDS, "")


def clean_safety_tags(c: str | Column) -> Column:
    """Safety tags written as a list in text, reduced to the bare tags.

    Null gives 'none'. The value is stripped; '', '[]' or 'nan' give 'none'. Otherwise
    every bracket and quote is deleted and the rest stripped again, '' giving 'none'.
    Tags are not split, sorted or case-folded, and the result is never null.
    """
    stripped = strip_whitespace(c)
    bare = strip_whitespace(F.translate(stripped, "[]\"'", ""))
    return (
        F.when(_col(c).isNull(), F.lit("none"))
        .when(stripped.isin("", "[]", "nan"), F.lit("none"))
        .when(bare == "", F.lit("none"))
        .otherwise(bare)
    )


def normalize_whitespace(c: str | Column) -> Column:
    """Collapse each whitespace run to one space and strip both ends; null stays null."""
    # After the collapse every run is a single U+0020, which is all that trim removes.
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def capitalize_first(c: str | Column) -> Column:
    """First character in title case (full mapping, so 'ß' gives 'Ss'), the rest lower."""
    c = _col(c)
    return F.concat(F.initcap(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def source_file_name(key: str | Column) -> Column:
    """The last path segment of an object key."""
    return F.substring_index(_col(key), "/", -1)


def decode_object_key(key: str | Column) -> Column:
    """Decode a key as storage notifications carry it: '+' is a space, then %XX escapes
    decode as UTF-8. A malformed escape gives null."""
    return F.try_url_decode(_col(key))


def path_suffix(key: str | Column) -> Column:
    """Text after the last '.' of the last path segment, case kept; '' when there is no
    '.' in that segment or the key is a folder marker ending in '/'."""
    name = source_file_name(key)
    return F.when(F.instr(name, ".") == 0, F.lit("")).otherwise(F.substring_index(name, ".", -1))
