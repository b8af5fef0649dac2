"""Days on which a daily series moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import day_of

SHORTEST_RUN = 7
CUT_PRICE = 3.0   # of a cut, in daily variances times the logarithm of the days
CUTS = "series string, utm_source string, utm_campaign string, change_date date, mean_before double, mean_after double"


def level_cuts(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where to cut a series into runs of at least ``shortest`` days around their means.

    The cuts have the smallest sum of squared deviations plus a price per cut, which
    follows from how much neighbouring days differ.  Among equals the fewest cuts
    win, then the earliest.  The best cuts of every beginning are built from those of
    shorter ones.
    """
    days = len(values)
    if days < 2 * shortest:
        return []
    centred = values - np.rint(values.mean())
    price = CUT_PRICE * np.mean(np.diff(centred) ** 2) / 2 * np.log(days)
    sums, squares = (np.concatenate([[0.0], np.cumsum(centred ** power)]) for power in (1, 2))
    equal = 1e-9 * (squares[-1] + price)
    total, cuts = np.full(days + 1, np.inf), [()] * (days + 1)
    for end in range(shortest, days + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        price_so_far = np.where(starts > 0, total[starts] + price, 0.0) + spread
        near = starts[price_so_far <= price_so_far.min() + equal]
        total[end] = price_so_far.min()
        cuts[end] = min(((*cuts[s], s) if s else () for s in near.tolist()), key=lambda c: (len(c), c))
    return list(cuts[-1])


def _cut_series(rows: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one series, from its rows ``day`` and ``amount``; missing days are 0."""
    first = min(rows["day"])
    place = np.array([(d - first).days for d in rows["day"]])
    values = np.zeros(place.max() + 1)
    values[place] = rows["amount"].to_numpy(float)
    cuts = level_cuts(values)
    means = [run.mean() for run in np.split(values, cuts)]
    name = rows[["series", "utm_source", "utm_campaign"]].iloc[0].tolist()
    found = [(*name, first + dt.timedelta(days=c), before, after) for c, before, after in zip(cuts, means, means[1:])]
    return pd.DataFrame(found, columns=[c.split()[0] for c in CUTS.split(", ")], dtype=object)


def volume_change_points(leads: DataFrame, feeds: list[tuple[str, DataFrame]]) -> DataFrame:
    """Lasting changes of the daily number of leads and of each campaign's daily spend.

    A series has one row per day, so no task holds more than the calendar.
    """
    nothing = F.lit(None).cast("string")
    series = [leads.where(F.col("created_at").isNotNull()).groupBy(day_of("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("amount"))
              .select(F.lit("leads").alias("series"), nothing.alias("utm_source"), nothing.alias("utm_campaign"), "day", "amount")]
    series += [feed.select(F.lit("spend").alias("series"), "utm_source", "utm_campaign", F.col("campaign_date").alias("day"),
                           F.coalesce("daily_spent", F.lit(0)).alias("amount")) for _, feed in feeds]
    stacked = series[0]
    for more in series[1:]:
        stacked = stacked.unionByName(more)
    keys = ("series", "utm_source", "utm_campaign")
    return (stacked.groupBy(*keys, "day").agg(F.sum("amount").alias("amount"))
            .groupBy(*keys).applyInPandas(_cut_series, CUTS))
