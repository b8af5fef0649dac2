"""Budget planning: response curves, the best split of a budget, and what a pause costs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import day_of
from clickledger.operators.attribution import paid_visits
from clickledger.operators.mart import UTM, merged_ad_spend

LARGEST_HALF = 10         # half-spend is at most so many times the largest daily spend
GRID = 400
COMPARED_CAMPAIGNS = 50   # largest campaigns that stand in for one that was cut back
CURVE = ("utm_source string, utm_medium string, utm_campaign string, max_leads double, half_spend double, "
         "current_spend double")
EFFECT = "utm_source string, utm_campaign string, actual_visits long, expected_visits double, lost_visits double"
PAUSE_DAY = dt.date(2023, 9, 1)
PAUSED_ENDINGS = tuple("01234567")  # last characters of the visitor ids that a pause takes away


def fit_curve(spend: np.ndarray, leads: np.ndarray) -> tuple[float, float]:
    """``a`` and ``b`` of the curve ``a * x / (x + b)`` with the smallest squared error.

    The best ``a`` follows from ``b``, which is searched on a grid over its whole range,
    then on finer ones around the best place.
    """
    low, high = 0.0, np.log(LARGEST_HALF * spend.max())
    for _ in range(4):
        halves = np.exp(np.linspace(low, high, GRID))
        shape = spend[:, None] / (spend[:, None] + halves)
        most = np.maximum(leads @ shape / (shape ** 2).sum(axis=0), 0)
        best = int(((leads[:, None] - most * shape) ** 2).sum(axis=0).argmin())
        step = (high - low) / (GRID - 1)
        low, high = max(np.log(halves[best]) - step, 0.0), min(np.log(halves[best]) + step, high)
    return float(most[best]), float(max(halves[best], 1.0))


def response_curves(feeds: list[tuple[str, DataFrame]], by_lead: DataFrame) -> DataFrame:
    """Leads against daily spend for every campaign with spend: ``utm_*, max_leads,
    half_spend, current_spend``.

    ``by_lead`` credits each lead to a visit.  A campaign's task holds one row per day.
    """
    spend = merged_ad_spend(feeds).where(F.col("total_cost") > 0).dropna(subset=["visit_date", *UTM])
    leads = (by_lead.where(F.col("lead_id").isNotNull()).groupBy(day_of("visit_date").alias("visit_date"), *UTM)
             .agg(F.count(F.lit(1)).alias("leads")))
    days = spend.join(leads, ["visit_date", *UTM], "left").select(*UTM, "total_cost", F.coalesce("leads", F.lit(0)).alias("leads"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = fit_curve(rows["total_cost"].to_numpy(float), rows["leads"].to_numpy(float))
        return pd.DataFrame([(*rows[list(UTM)].iloc[0], a, b, rows["total_cost"].mean())],
                            columns=[*UTM, "max_leads", "half_spend", "current_spend"])

    return days.groupBy(*UTM).applyInPandas(fit, CURVE)


def split_budget(curves: DataFrame) -> DataFrame:
    """Spread the sum of ``current_spend`` so that the expected leads are as many as possible.

    Money goes where the next unit brings most, until all funded campaigns return the
    same.  That common return follows from the campaigns sorted by their first return,
    one row each.  Without any expected leads the spend stays as it is.
    """
    root = F.sqrt(F.col("max_leads") * F.col("half_spend"))
    funded = Window.orderBy((F.col("half_spend") / F.col("max_leads")).asc_nulls_last(), *UTM)
    everything = Window.partitionBy()
    budget = F.sum("current_spend").over(everything)
    ranked = (curves.withColumn("max_leads", F.nullif("max_leads", F.lit(0.0)))
              .withColumn("_level", (budget + F.sum("half_spend").over(funded)) / F.sum(root).over(funded)))
    # The level falls with each campaign that deserves money and rises with the others.
    level = F.min(F.when(F.col("max_leads").isNotNull(), F.col("_level"))).over(everything)
    wanted = F.coalesce(F.greatest(root * level - F.col("half_spend"), F.lit(0.0)), F.lit(0.0))
    plan = ranked.withColumn("planned_spend", F.when(level.isNull(), F.col("current_spend")).otherwise(
        F.when(F.col("max_leads").isNull(), F.lit(0.0)).otherwise(wanted)))
    most = F.coalesce("max_leads", F.lit(0.0))
    return plan.select(*UTM, most.alias("max_leads"), "half_spend", "current_spend", "planned_spend",
                       (most * F.col("planned_spend") / (F.col("planned_spend") + F.col("half_spend"))).alias("expected_leads"))


def control_weights(own: np.ndarray, others: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights, not negative and with sum 1, under which ``others`` come closest to ``own``.

    ``others`` has a column per series.  Least squares by gradient steps, each followed
    by the nearest point that meets the conditions.
    """
    count = others.shape[1]
    weights = np.full(count, 1 / count)
    square, target = others.T @ others, others.T @ own
    rate = 1 / max(np.linalg.norm(square, 2), 1e-12)
    for _ in range(steps):
        moved = weights - rate * (square @ weights - target)
        falling = np.sort(moved)[::-1]
        excess = (np.cumsum(falling) - 1) / np.arange(1, count + 1)
        weights = np.maximum(moved - excess[np.flatnonzero(falling > excess)[-1]], 0)
    return weights


def campaign_pause_effect(sessions: DataFrame, pause_day: dt.date = PAUSE_DAY,
                          endings: tuple[str, ...] = PAUSED_ENDINGS) -> DataFrame:
    """What each campaign would lose if it were cut back on ``pause_day``.

    The pause is played through for one campaign at a time: from that day on, visits
    of visitor ids with one of ``endings`` are taken away.  What would have come without
    it is estimated from the other campaigns: their daily visits, each relative to its
    own mean before the pause, are weighted to follow the campaign before that day.  The
    ``COMPARED_CAMPAIGNS`` largest ones serve for all, so tasks share a small table.
    """
    campaign = ("source", "campaign")
    day, paused = day_of("visit_date"), F.lit(str(pause_day)).cast("date")
    visits = paid_visits(sessions).dropna(subset=["visit_date", *campaign])
    stays = (day < paused) | ~F.substring("visitor_id", -1, 1).isin(*endings)
    daily = visits.groupBy(*campaign, day.alias("day")).agg(F.count(F.lit(1)).alias("visits"), F.count_if(stays).alias("kept"))
    before = F.col("day") < paused
    sizes = (daily.groupBy(*campaign).agg(F.sum(F.when(before, F.col("visits"))).alias("earlier"),
                                          F.sum(F.when(~before, F.col("kept"))).alias("later"))
             .where("earlier is not null and later is not null"))
    largest = sizes.orderBy(F.desc("earlier"), *campaign).limit(COMPARED_CAMPAIGNS).select(*campaign)
    compared = daily.join(largest, list(campaign), "left_semi").select(*campaign, "day", "visits").toPandas()
    # Broken clocks leave single visits decades ago; a day counts if many campaigns have it.
    table = compared.pivot_table(index="day", columns=list(campaign), values="visits", fill_value=0).sort_index()
    table = table[(table > 0).sum(axis=1) > table.shape[1] / 10]
    earlier = np.array([d < pause_day for d in table.index], bool)

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        name = tuple(rows[list(campaign)].iloc[0])
        others = table.drop(columns=[name], errors="ignore").to_numpy(float)
        own = rows.set_index("day")["visits"].reindex(table.index[earlier], fill_value=0).to_numpy(float)
        means = others[earlier].mean(axis=0) if earlier.any() else np.zeros(others.shape[1])
        others = others[:, means > 0] / means[means > 0]
        expected = own.mean() * (~earlier).sum() if earlier.any() else 0.0
        if others.shape[1] and own.any():
            expected = own.mean() * (others[~earlier] @ control_weights(own / own.mean(), others[earlier])).sum()
        actual = int(rows["kept"][[d >= pause_day for d in rows["day"]]].sum())
        return pd.DataFrame([(*name, actual, expected, expected - actual)],
                            columns=["utm_source", "utm_campaign", "actual_visits", "expected_visits", "lost_visits"])

    return daily.join(sizes.select(*campaign), list(campaign), "left_semi").groupBy(*campaign).applyInPandas(estimate, EFFECT)
