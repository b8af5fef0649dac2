"""Which visitors will come back, and how often.

Every visitor comes in a week with a chance of their own, until one week they are gone
for good.  Both chances differ between visitors, each by a beta distribution (the
beta-geometric/beta-binomial model of Fader, Hardie and Shang).  A visitor's history then
comes down to three numbers: weeks since the first visit, weeks with a visit after the
first, and the week of the last one.  Visitors who share them get the same forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import epoch_micros

HISTORY_WEEKS = 52   # at most 62, the bits of a long
HORIZON_WEEKS = 4
WEEK_MICROS = 7 * 86_400_000_000
HISTORY = ("weeks", "returns", "last_return")
LARGEST_LOG = 7.0    # of the four parameters of the distributions, and of their inverse


def visit_histories(sessions: DataFrame, now: dt.datetime | None, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """``visitor_id, weeks, returns, last_return`` of each visitor seen in the
    ``history_weeks`` before ``now``.

    Weeks are counted back from ``now``.  A visitor's weeks are the bits of one number,
    so a very busy visitor is no larger than others when rows meet.
    """
    age = F.floor((epoch_micros(F.lit(str(now) if now else None).cast("timestamp_ntz")) - epoch_micros("visit_date")) / WEEK_MICROS)
    weeks = (sessions.select("visitor_id", age.cast("int").alias("age")).where(F.col("age").between(0, history_weeks - 1))
             .groupBy("visitor_id").agg(F.bit_or(F.expr("shiftleft(1L, age)")).alias("seen")))
    first = F.length(F.bin("seen")) - 1
    latest = F.bit_count(F.col("seen").bitwiseAND(-F.col("seen")) - 1)
    return weeks.select("visitor_id", first.alias("weeks"), (F.bit_count("seen") - 1).alias("returns"),
                        (first - latest).alias("last_return"))


def _log_rising(start: float, count: int) -> np.ndarray:
    """Logarithms of ``start * (start + 1) * ...`` with 0 to ``count`` factors."""
    return np.append(0.0, np.cumsum(np.log(start + np.arange(count))))


class ReturnModel:
    """Chances of histories of up to ``weeks`` weeks, from the logarithms of the
    parameters of both beta distributions (visit, no visit, leave, stay)."""

    def __init__(self, parameters: np.ndarray, weeks: int) -> None:
        visit, none, leave, stay = np.exp(parameters)
        size = weeks + 1
        self.staying = np.exp(_log_rising(stay, size) - _log_rising(leave + stay, size))
        leaving = -np.diff(self.staying)  # in the week after so many
        returns, known = np.arange(size)[:, None], np.arange(size)[None, :]
        # Chance of certain weeks with visits, if the visitor stayed for so many weeks.
        self.pattern = np.where(known >= returns, np.exp(
            _log_rising(visit, weeks)[returns] + _log_rising(none, weeks)[np.maximum(known - returns, 0)]
            - _log_rising(visit + none, weeks)[known]), 0.0)
        self.visit, self.both = visit, visit + none
        gone = np.where(known.T < known, (self.pattern * leaving)[:, :, None], 0.0)
        # By returns, last return and weeks: gone in any week since the last return.
        self.gone = gone[:, ::-1].cumsum(axis=1)[:, ::-1]

    def here(self, weeks: np.ndarray, returns: np.ndarray) -> np.ndarray:
        """Chance of a history whose visitor has not left yet."""
        return self.pattern[returns, weeks] * self.staying[weeks]

    def likelihood(self, weeks: np.ndarray, returns: np.ndarray, last_return: np.ndarray) -> np.ndarray:
        return self.here(weeks, returns) + self.gone[returns, last_return, weeks]


def fit_returns(histories: pd.DataFrame) -> np.ndarray:
    """The parameters under which ``histories``, with their number of ``visitors``, are likeliest.

    Each parameter is moved up and down by ever smaller steps, and a round that helped is
    repeated as a whole.
    """
    columns, visitors = [histories[c].to_numpy() for c in HISTORY], histories["visitors"].to_numpy()
    longest = int(columns[0].max())

    def cost(at: np.ndarray) -> float:
        if np.abs(at).max() > LARGEST_LOG:
            return np.inf
        return -float(visitors @ np.log(ReturnModel(at, longest).likelihood(*columns)))

    best, step = np.zeros(4), 1.0
    lowest = cost(best)
    while step > 1e-3:
        start = best
        for move in np.vstack([np.eye(4), -np.eye(4)]) * step:
            if (found := cost(best + move)) < lowest:
                best, lowest = best + move, found
        if (best == start).all():
            step /= 2
        while (found := cost(2 * best - start)) < lowest:
            start, best, lowest = best, 2 * best - start, found
    return best


def expected_returns(histories: pd.DataFrame, parameters: np.ndarray, horizon_weeks: int = HORIZON_WEEKS) -> pd.DataFrame:
    """Add to each history the chance that its visitor still comes, and the number of the
    next ``horizon_weeks`` in which a visit is expected."""
    weeks, returns, last_return = (histories[c].to_numpy() for c in HISTORY)
    model = ReturnModel(parameters, int(weeks.max(initial=0)) + horizon_weeks)
    total = model.likelihood(weeks, returns, last_return)
    stays = model.staying[weeks[:, None] + np.arange(1, horizon_weeks + 1)].sum(axis=1)
    visits = (model.visit + returns) / (model.both + weeks)
    return histories.assign(still_coming=model.here(weeks, returns) / total,
                            expected_weeks=model.pattern[returns, weeks] * stays * visits / total)


def returning_visitors(sessions: DataFrame, now: dt.datetime | None = None, history_weeks: int = HISTORY_WEEKS,
                       horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """For each visitor of the last year, the chance that they still come and the number
    of the next four weeks in which they are expected.

    Weeks end at ``now``, by default when the last visit was loaded.  The model is fitted
    on all visitors, from the number of them with each history.  There are at most
    ``history_weeks ** 3 / 6`` histories however many visitors come, 23,000 for a year.
    Returns ``visitor_id, weeks, returns, last_return, still_coming, expected_weeks``.
    """
    now = now or sessions.agg(F.max("loaded_at")).first()[0]
    visitors = visit_histories(sessions, now, history_weeks)
    counts = visitors.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("visitors")).toPandas()
    schema = "weeks int, returns int, last_return int, still_coming double, expected_weeks double"
    if counts.empty:
        forecast = sessions.sparkSession.createDataFrame([], schema)
    else:
        found = expected_returns(counts, fit_returns(counts), horizon_weeks).drop(columns="visitors")
        forecast = sessions.sparkSession.createDataFrame(found, schema)
    return visitors.join(forecast, list(HISTORY)).select("visitor_id", *HISTORY, "still_coming", "expected_weeks")
