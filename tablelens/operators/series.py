"""Phases and delays in time series, one series per group.

A series has one row per day or week, so a group is as long as the period on
record and fits a task however many series there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def straight_phases(time: np.ndarray, value: np.ndarray, *, shortest: int = 3, penalty: float = 2.0) -> list[tuple[int, int, float]]:
    """(first, last, slope) of the phases that describe a series best.

    Each phase of ``shortest`` or more points has its own least-squares line.
    The squared errors plus ``penalty`` per phase are the least possible: the
    best division up to a point is the best over all starts of its last
    phase. A shorter series has no phase.
    """
    n = len(time)
    if n < shortest:
        return []
    t, y = time - time.mean(), value - value.mean()
    sums = np.concatenate([np.zeros((1, 6)), np.cumsum(np.column_stack([np.ones(n), t, y, t * t, t * y, y * y]), axis=0)])

    def lines(end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared error and slope of the phases from each possible start to ``end``."""
        m, st, sy, stt, sty, syy = (sums[end] - sums[: end - shortest + 1]).T
        tt, ty, yy = stt - st * st / m, sty - st * sy / m, syy - sy * sy / m
        return np.maximum(yy - ty * ty / tt, 0), ty / tt

    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        total = cost[: end - shortest + 1] + lines(end)[0] + penalty
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    phases, end = [], n
    while end:
        phases.append((int(start[end]), end - 1, float(lines(end)[1][start[end]])))
        end = start[end]
    return phases[::-1]


def growth_phases(weeks: DataFrame, group: str, week: str, value: str) -> DataFrame:
    """(``group``, phase, first_week, last_week, slope) given one row per group and week.

    ``week`` is the date on which a week begins; slopes are per week.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(week)
        days = pd.to_datetime(rows[week])
        time = (days - days.iloc[0]).dt.days.to_numpy() / 7.0
        found = straight_phases(time, rows[value].to_numpy(float))
        dates = rows[week].to_numpy()
        return pd.DataFrame(
            [(rows[group].iloc[0], i, dates[a], dates[b], slope) for i, (a, b, slope) in enumerate(found, 1)],
            columns=[group, "phase", "first_week", "last_week", "slope"],
        )

    kind = weeks.schema[group].dataType.simpleString()
    return weeks.select(group, week, value).groupBy(group).applyInPandas(
        divide, f"{group} {kind}, phase int, first_week date, last_week date, slope double"
    )


def best_delay(first: np.ndarray, second: np.ndarray, *, longest: int, fewest: int) -> tuple | None:
    """(delay, correlation, pairs, sum of first, sum of second) for the delay at
    which ``second`` follows ``first`` most closely.

    Both have one value per day, NaN where there is none. Delays from 0 to
    ``longest`` days count if they have ``fewest`` pairs and neither side is
    constant. Correlations are compared to nine places, the shortest delay
    winning; None if no delay counts.
    """
    best = None
    for delay in range(min(longest, len(first) - 1) + 1):
        a, b = first[: len(first) - delay], second[delay:]
        both = ~(np.isnan(a) | np.isnan(b))
        a, b = a[both], b[both]
        if len(a) < fewest or np.ptp(a) == 0 or np.ptp(b) == 0:
            continue
        x, y = a - a.mean(), b - b.mean()
        r = float(np.clip(x @ y / np.sqrt((x @ x) * (y @ y)), -1, 1))
        if best is None or round(r, 9) > round(best[1], 9):
            best = delay, r, len(a), float(a.sum()), float(b.sum())
    return best


def delays(days: DataFrame, group: str, date: str, first: str, second: str, *, longest: int = 42, fewest: int = 30) -> DataFrame:
    """(``group``, delay, correlation, n, first_sum, second_sum) as :func:`best_delay`
    finds them, given one row per group and day; all but ``group`` are NULL if no delay counts."""

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(rows[date]).dt.normalize()
        at = (at - at.min()).dt.days.to_numpy()
        series = np.full((2, at.max() + 1), np.nan)
        series[:, at] = rows[[first, second]].to_numpy(float).T
        found = best_delay(*series, longest=longest, fewest=fewest) or (None,) * 5
        columns = [group, "delay", "correlation", "n", "first_sum", "second_sum"]
        return pd.DataFrame([(rows[group].iloc[0], *found)], columns=columns)

    kind = days.schema[group].dataType.simpleString()
    return days.select(group, date, first, second).groupBy(group).applyInPandas(
        follow, f"{group} {kind}, delay int, correlation double, n long, first_sum double, second_sum double"
    )
