"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_label(c: str | Column) -> Column:
    """A whole number with dots between groups of three digits: 8203 gives '8.203'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(c, 0), ",", ".")
