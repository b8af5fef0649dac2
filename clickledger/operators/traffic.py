"""Traffic reports over the raw visit log: visits and visitors per calendar
bucket and channel.  Each is one partially aggregated group-by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import day_of, epoch_micros, monday_of, month_of

GRAINS = {"day": day_of, "week": monday_of, "month": month_of}


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Visits with a visitor id per calendar day, organic included; untimed
    visits form one row with a NULL day."""
    return (sessions.groupBy(day_of("visit_date").alias("visit_date"))
            .agg(F.count("visitor_id").alias("visits_count")))


def daily_unique_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitor ids per calendar day."""
    return (sessions.groupBy(day_of("visit_date").alias("visit_date"))
            .agg(F.count_distinct("visitor_id").alias("visitors_count")))


def visits_by_source(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """All visits per source and calendar bucket (``day``, Monday-based
    ``week`` or ``month``); source compared exactly, NULLs form groups."""
    bucket = GRAINS[grain]
    return (sessions.groupBy("source", bucket("visit_date").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visits_count"))
            .select("source", "visits_count", "visit_date"))


def coarser_visits(daily: DataFrame, grain: str) -> DataFrame:
    """``visits_by_source`` per ``week`` or ``month``, summed up from its daily rows."""
    return (daily.groupBy("source", GRAINS[grain]("visit_date").alias("visit_date"))
            .agg(F.sum("visits_count").alias("visits_count")).select("source", "visits_count", "visit_date"))


def daily_leads(leads: DataFrame) -> DataFrame:
    """Leads created per calendar day, attributed or not."""
    return (leads.groupBy(day_of("created_at").alias("created_date"))
            .agg(F.count(F.lit(1)).alias("leads_count")))


def campaign_clicks(sessions: DataFrame) -> DataFrame:
    """All visits per source and campaign, without a paid filter."""
    return (sessions.groupBy(F.col("source").alias("utm_source"), F.col("campaign").alias("utm_campaign"))
            .agg(F.count(F.lit(1)).alias("count_click")))


def visits_by_weekday_hour(sessions: DataFrame) -> DataFrame:
    """Visits and distinct visitors per ISO weekday (1 = Monday) and hour, read
    from the stored wall-clock time."""
    timed = sessions.where(F.col("visit_date").isNotNull())
    return (timed.groupBy((F.weekday("visit_date") + 1).alias("weekday"),
                          F.hour("visit_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits_count"),
                 F.count_distinct("visitor_id").alias("visitors_count")))


def new_vs_returning_daily(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per day split into first-time and returning.

    Works on distinct (visitor, day) pairs, so repeated and same-day visits
    collapse before the per-visitor first-day aggregate.
    """
    days = (sessions.where(F.col("visit_date").isNotNull())
            .select("visitor_id", day_of("visit_date").alias("visit_date")).distinct())
    first = days.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    return (days.join(first, "visitor_id")
            .groupBy("visit_date")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count_if(F.col("visit_date") == F.col("_first")).alias("new_visitors"))
            .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors")))


def rolling_7d_unique_visitors(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Exact distinct visitors on each day with visits and over the trailing
    ``days`` days (the day itself included).

    A visit day d of a visitor makes it count in the windows ending on d up to
    d + days - 1, but only until its next visit day takes over.  Those coverage
    ranges are disjoint per visitor, so expanding them and counting rows per
    window end gives exact distinct counts without a distinct set per window.
    The window over a visitor's distinct days is bounded by the calendar.
    """
    vd = (sessions.where(F.col("visit_date").isNotNull())
          .select("visitor_id", day_of("visit_date").alias("d")).distinct())
    nxt = F.lead("d").over(Window.partitionBy("visitor_id").orderBy("d"))
    last_end = F.date_add("d", days - 1)
    ranges = vd.withColumn("_end", F.least(last_end, F.date_sub(F.coalesce(nxt, F.date_add(last_end, 1)), 1)))
    covered = (ranges.select(F.explode(F.sequence(F.col("d"), F.col("_end"))).alias("visit_date"))
               .groupBy("visit_date").agg(F.count(F.lit(1)).alias("visitors_7d")))
    daily = vd.groupBy(F.col("d").alias("visit_date")).agg(F.count(F.lit(1)).alias("visitors_1d"))
    return daily.join(covered, "visit_date").select("visit_date", "visitors_1d", "visitors_7d")


def duplicate_sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows per visit day (NULL day a group)."""
    per_row = (sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(day_of("visit_date").alias("visit_date"))
            .agg(F.sum("_n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))


def late_arrivals_by_day(sessions: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per visit day: rows, rows loaded more than ``late_after_hours`` after the
    visit, and the largest load delay in hours."""
    delay = epoch_micros("loaded_at") - epoch_micros("visit_date")
    return (sessions.where(F.col("visit_date").isNotNull())
            .groupBy(day_of("visit_date").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(delay > late_after_hours * 3_600_000_000).alias("late_rows"),
                 (F.max(delay) / 3_600_000_000.0).alias("max_delay_hours")))
