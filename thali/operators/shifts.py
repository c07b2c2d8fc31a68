"""Lasting changes in the level of demand."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.session import cut_lineage

#: Totals that differ by less count as equal.
TIE = 1e-9


def best_periods(orders: np.ndarray, days: np.ndarray, cut_cost: float) -> list[int]:
    """First blocks of the periods into which consecutive blocks are best cut.

    A period of L days with S orders costs -2 * S * ln(S / L), as under a steady
    rate, and each cut costs ``cut_cost``. The best way to cut what follows a block is found
    from the end on; ties go to fewer periods, then to earlier cuts.
    """
    n = len(orders)
    sums, lengths = np.concatenate([[0], np.cumsum(orders)]), np.concatenate([[0], np.cumsum(days)])
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        s, length = sums[i + 1 :] - sums[i], lengths[i + 1 :] - lengths[i]
        total = -2 * s * np.log(np.maximum(s, 1) / length) + cost[i + 1 :]
        total[:-1] += cut_cost
        near = np.flatnonzero(total <= total.min() + TIE)
        j = near[np.argmin(periods[i + 1 + near])]
        cost[i], periods[i], following[i] = total[j], periods[i + 1 + j] + 1, i + 1 + j
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    return starts


def city_demand_shifts(orders: DataFrame) -> DataFrame:
    """Periods of steady demand in each city, cut where the level of orders changed for good.

    Periods start on the first day of all orders or on a Sunday. A city is one
    small series of weekly counts, made before the shuffle.
    """
    week = F.date_sub("order_date", F.dayofweek("order_date") - 1)
    weekly = cut_lineage(orders.groupBy("city", week.alias("week")).agg(F.count(F.lit(1)).alias("n"), F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    first, last = weekly.agg(F.min("first"), F.max("last")).first()
    schema = "city string, period_start date, period_end date, total_orders long, orders_per_day double"
    if first is None:
        return orders.sparkSession.createDataFrame([], schema)
    one = datetime.timedelta(days=1)
    sunday = first - one * (first.isoweekday() % 7)
    starts = [max(first, sunday + 7 * i * one) for i in range((last - sunday).days // 7 + 1)]
    days = np.diff([d.toordinal() for d in [*starts, last + one]])

    def cut(city: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(starts), np.int64)
        counts[[(d - sunday).days // 7 for d in city["week"]]] = city["n"]
        found = best_periods(counts, days, 2 * math.log(days.sum()))
        total, length = np.add.reduceat(counts, found), np.add.reduceat(days, found)
        begun = [starts[i] for i in found]
        return pd.DataFrame({"city": city["city"].iloc[0], "period_start": begun, "period_end": [d - one for d in begun[1:]] + [last], "total_orders": total, "orders_per_day": total / length})

    return weekly.groupBy("city").applyInPandas(cut, schema)
