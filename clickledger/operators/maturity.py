"""How the funnel of a visit day looked some time later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import day_of, is_sale, latest_first_key
from clickledger.operators.attribution import VISIT_TIES, paid_visits

AGES = (1, 7, 14, 30)


def campaign_report_maturity(sessions: DataFrame, history: DataFrame, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue of each visit day as they stood
    ``ages`` full days after it.

    ``history`` has every state of every lead with its period.  A visitor counts on
    the day of its latest paid visit known at the time, so it leaves a day when a
    later visit is loaded.  Visits are first reduced to one row per visitor, visit day
    and day of loading; a visitor then has no more rows than the calendar has days.
    """
    paid = paid_visits(sessions).withColumn("day", day_of("visit_date"))
    # Reports are drawn at midnight; this is the first midnight that knows the visit.
    known = F.date_add(day_of(F.col("loaded_at") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    pick = F.struct(latest_first_key("visit_date", VISIT_TIES).alias("k"), "visit_date")
    visits = paid.groupBy("visitor_id", "day", known.alias("known")).agg(F.min(pick).alias("pick"))
    picks = [F.min(F.when(F.col("known") <= F.date_add("day", age + 1), F.col("pick"))).alias(f"at_{age}") for age in ages]
    per_day = visits.groupBy("visitor_id", "day").agg(F.min("known").alias("first_known"), *picks)
    visitor = Window.partitionBy("visitor_id")
    later = visitor.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    # An untimed visit ranks before all others and takes the visitor out of every day.
    gone = F.least(F.min("first_known").over(later), F.min(F.when(F.col("day").isNull(), F.col("first_known"))).over(visitor))
    standing = F.explode(F.array(*[F.struct(F.lit(a).alias("age_days"), F.col(f"at_{a}.visit_date").alias("clicked"))
                                   for a in ages])).alias("s")
    clicks = (per_day.withColumn("gone", gone).where(F.col("day").isNotNull()).select("visitor_id", "day", "gone", standing)
              .select("visitor_id", "day", "gone", "s.*").withColumn("drawn", F.date_add("day", F.col("age_days") + 1))
              .where(F.col("clicked").isNotNull() & (F.col("gone").isNull() | (F.col("gone") > F.col("drawn")))))

    states = history.where(F.col("visitor_id").isNotNull()).withColumnRenamed("visitor_id", "lead_visitor")
    moment = F.col("drawn").cast("timestamp_ntz")
    follows = ((F.col("visitor_id") == F.col("lead_visitor")) & (F.col("created_at") >= F.col("clicked"))
               & (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    first = F.min(F.struct("created_at", "lead_id", "amount", is_sale().alias("sale"))).alias("lead")
    leads = clicks.join(states, follows).groupBy("visitor_id", "day", "age_days").agg(first)
    zero = F.lit(0).cast("long")
    counts = (clicks.select("day", "age_days", F.lit(1).alias("visitors"), zero.alias("leads"), zero.alias("sales"),
                            zero.alias("money"))
              .unionByName(leads.select("day", "age_days", zero.alias("visitors"), F.lit(1).cast("long").alias("leads"),
                                        F.col("lead.sale").cast("long").alias("sales"),
                                        F.coalesce("lead.amount", zero).alias("money"))))
    # Days without any visitor left are reported as well.
    latest = sessions.agg(F.max("loaded_at")).first()[0]
    days = (paid.where(F.col("day").isNotNull()).select("day").distinct()
            .select("day", F.explode(F.array(*map(F.lit, ages))).alias("age_days"))
            .where(F.date_add("day", F.col("age_days") + 1).cast("timestamp_ntz") <= F.lit(str(latest)).cast("timestamp_ntz")))
    sums = counts.groupBy("day", "age_days").agg(*[F.sum(c).cast("long").alias(c) for c in ("visitors", "leads", "sales", "money")])
    return days.join(sums, ["day", "age_days"], "left").select(
        F.col("day").alias("visit_date"), "age_days",
        *[F.coalesce(c, zero).alias(name) for c, name in (("visitors", "visitors_count"), ("leads", "leads_count"),
                                                          ("sales", "purchases_count"), ("money", "revenue"))])
