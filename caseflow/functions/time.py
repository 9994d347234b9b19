"""Instant expressions. The session time zone must be UTC (see caseflow.session.use_utc)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.schema import INSTANT_TEXT_FORMAT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_text(c: str | Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SS.ffffff+00:00'."""
    return F.date_format(_col(c), INSTANT_TEXT_FORMAT)


def parse_instant(c: str | Column) -> Column:
    """ISO 8601 text with an offset to an instant; unparsable text gives null."""
    return F.try_to_timestamp(_col(c))


def calendar_parts(c: str | Column) -> dict[str, Column]:
    """Year, month, day of month and weekday (Sunday = 1) of an instant."""
    c = _col(c)
    return {
        "ano": F.year(c),
        "mes": F.month(c),
        "dia": F.dayofmonth(c),
        "dia_semana": F.dayofweek(c),
    }


def format_run_instant(ts: str) -> str:
    """A run instant given as ISO 8601 text, in the layer's text form.

    Text without an offset is taken as UTC.
    """
    parsed = datetime.fromisoformat(ts)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
