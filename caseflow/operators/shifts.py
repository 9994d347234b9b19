"""Days from which an agency lastingly receives or answers more or fewer cases than before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions import normalize_whitespace, parse_instant
from caseflow.schema import AGENCY, INGESTED_AT
from caseflow.session import saved_table, ship_with_tasks

ship_with_tasks(__name__)

SHIFT_SCHEMA = f"series string, {AGENCY} string, shift_date date, level_before double, level_after double"


def level_shifts(counts: np.ndarray, least_days: int = 14, cut_weight: float = 6.0) -> list[int]:
    """The positions at which a series is best cut into runs of one level each.

    The best cuts have the least sum of squared deviations from the runs' means, plus a
    price for each cut: ``cut_weight`` times the series' noise (half the mean squared step
    from day to day) times the logarithm of its length. Of equal sums the one with the
    fewest cuts is taken, then the one with the earliest. Scaling a series moves no cut.
    """
    days = len(counts)
    if days < 2 * least_days:
        return []
    counts = np.asarray(counts, dtype=float)
    price = cut_weight * np.mean(np.diff(counts) ** 2) / 2 * np.log(days)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts**2))
    rounding = 1e-12 * squares[-1]

    # least[i]: the best sum for the days from i on; cuts[i] and following[i]: its cuts and its first one.
    least, cuts, following = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    least[days], cuts[days] = -price, -1
    for start in range(days - least_days, -1, -1):
        ends = np.arange(start + least_days, days + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + price + least[ends]
        best = ends[total <= total.min() + rounding]
        end = best[np.argmin(cuts[best])]
        least[start], cuts[start], following[start] = total[end - ends[0]], cuts[end] + 1, end
    found, at = [], following[0]
    while at < days:
        found.append(int(at))
        at = following[at]
    return found


def volume_shifts(trusted: DataFrame, replies: DataFrame, least_days: int = 14, cut_weight: float = 6.0) -> DataFrame:
    """Shifts in the daily cases and replies of every named agency, with the levels around them.

    A series covers every day of its table, with zero where the agency has no rows. Rows are
    counted by day before they are put together, so a series holds one number for each day,
    however many cases an agency gets.
    """
    received = trusted.select(F.lit("cases").alias("series"), AGENCY, F.to_date(parse_instant(INGESTED_AT)).alias("day"))
    answered = replies.select(F.lit("replies").alias("series"), normalize_whitespace(AGENCY).alias(AGENCY), F.to_date("answered_at").alias("day"))
    daily = saved_table(received.unionByName(answered).where("day IS NOT NULL").groupBy("series", AGENCY, "day").agg(F.count(F.lit(1)).alias("n")), "daily_volumes")
    span = daily.groupBy("series").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    placed = daily.where(F.col(AGENCY).isNotNull()).join(F.broadcast(span), "series")
    placed = placed.select("series", AGENCY, "first", F.date_diff("day", "first").alias("at"), (F.date_diff("last", "first") + 1).alias("days"), "n")

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series, agency, first, days = rows.loc[0, ["series", AGENCY, "first", "days"]]
        counts = np.zeros(days)
        counts[rows["at"]] = rows["n"]
        cuts = level_shifts(counts, least_days, cut_weight)
        levels = [float(run.mean()) for run in np.split(counts, cuts)]
        found = [(series, agency, first + pd.Timedelta(days=cut).to_pytimedelta(), *around) for cut, around in zip(cuts, zip(levels, levels[1:]))]
        return pd.DataFrame(found, columns=["series", AGENCY, "shift_date", "level_before", "level_after"])

    return placed.groupBy("series", AGENCY).applyInPandas(shifts, SHIFT_SCHEMA)
