"""Days on which a category's daily revenue moved to a lasting new level."""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date
from saleslake.functions.numbers import MONEY
from saleslake.session import materialize

#: A level that lasts fewer days is no new level.
PERIOD_DAYS = 7


def _distances(values: list[int]) -> list[int]:
    """For each leading run of ``values``, the sum of absolute differences from its median."""
    low, high, below, above, out = [], [], 0, 0, []
    for v in values:
        # The smaller half is kept in ``low`` (negated, largest first), the larger in ``high``.
        moved = -heapq.heappushpop(low, -v)
        heapq.heappush(high, moved)
        below, above = below + v - moved, above + moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            below, above = below + moved, above - moved
        median = -low[0]
        out.append(above - below + (len(low) - len(high)) * median)
    return out


def level_periods(values: list[int], least: int = PERIOD_DAYS) -> list[tuple[int, int]]:
    """Cuts a series into periods (first and last index) around steady medians.

    The cut makes the smallest total of every value's distance from its period's median
    and a price per break of 2 ln(n) mean distances from the whole series' median.  Of
    equal totals, the fewest breaks win, then the earliest.
    """
    n = len(values)
    price = 2 * math.log(n) * _distances(values)[-1] / n
    # From each start, the cheapest cut of what follows: total, breaks, distance and next start.
    best = {}
    for start in range(n - 1, -1, -1):
        options = []
        for end, distance in enumerate(_distances(values[start:]), start + 1):
            if end == n and (n - start >= least or start == 0):
                options.append((distance, 0, n))
            elif end in best and end - start >= least:
                options.append((distance + best[end][2], best[end][1] + 1, end))
        if options:
            best[start] = min((distance + breaks * price, breaks, distance, end) for distance, breaks, end in options)
    periods, start = [], 0
    while start < n:
        end = best[start][3]
        periods.append((start, end - 1))
        start = end
    return periods


def revenue_levels(events: DataFrame, least: int = PERIOD_DAYS) -> DataFrame:
    """Per category, the periods between lasting changes of its daily revenue, and their median day.

    Flash sales and other single days move no median, so they make no period.  The series
    runs over every UTC date from the first to the last event of any category, with 0 on
    days without events.  Events are summed to days before they are shuffled by category;
    one task then holds one number per calendar day, however many sales there are.  Events
    without a category or a time are left out.
    """
    known = events.where("categoria IS NOT NULL AND data_venda IS NOT NULL")
    daily = materialize(known.groupBy("categoria", utc_date("data_venda").alias("dt")).agg(F.sum("valor_total").cast(MONEY).alias("valor")))
    first, last = daily.agg(F.min("dt"), F.max("dt")).first()

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        cents = [0] * ((last - first).days + 1)
        for dt, value in zip(days["dt"], days["valor"]):
            cents[(dt - first).days] = 0 if value is None else int(value * 100)
        dates = pd.date_range(first, last).date
        rows = [(dates[a], dates[b], float(pd.Series(cents[a : b + 1]).median()) / 100) for a, b in level_periods(cents, least)]
        return pd.DataFrame(rows, columns=["inicio", "fim", "nivel"]).assign(categoria=days["categoria"].iloc[0])[["categoria", "inicio", "fim", "nivel"]]

    return daily.groupBy("categoria").applyInPandas(cut, "categoria string, inicio date, fim date, nivel double")
