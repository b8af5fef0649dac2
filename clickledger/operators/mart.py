"""The daily campaign mart: attributed funnel per visit day and UTM tags, with
ad spend attached.

The funnel is built from the per-visitor attribution; spend is summed per feed
and stacked.  Both sides are small aggregates (days x campaigns), so the join
between them is cheap whatever the size of the visit log; Spark picks a
broadcast join from its own size estimates when a side is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import SALE_REASON, SALE_STATUS, is_sale

UTM = ("utm_source", "utm_medium", "utm_campaign")
KEY = ("visit_date", *UTM)
MART_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "visit_date", "visitors_count",
                "total_cost", "leads_count", "purchases_count", "revenue")


def daily_campaign_funnel(by_visitor: DataFrame, sale_reason: str = SALE_REASON,
                          sale_status: int = SALE_STATUS) -> DataFrame:
    """Visitors, leads, purchases and revenue per visit day and tags.

    Groups keep NULL keys.  A purchase is a lead whose reason is the sale text
    or whose status is the sale status; revenue sums every attributed amount.
    """
    return (by_visitor.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("visitors_count"),
                 F.count("lead_id").alias("leads_count"),
                 F.count_if(is_sale("closing_reason", "status_id", sale_reason, sale_status)
                            & F.col("lead_id").isNotNull()).alias("purchases_count"),
                 F.sum("amount").cast("long").alias("revenue"))
            .select(*UTM, "visit_date", "visitors_count", "leads_count", "purchases_count", "revenue"))


def spend_per_key(feed: DataFrame) -> DataFrame:
    """One feed's spend per day and tags; a sum of only NULLs is NULL."""
    return (feed.groupBy(F.col("campaign_date").alias("visit_date"), *UTM)
            .agg(F.sum("daily_spent").cast("long").alias("total_cost")))


def daily_ad_spend(feeds: Iterable[tuple[str, DataFrame]], with_feed: bool = False) -> DataFrame:
    """Spend per day and tags for each feed, stacked without merging feeds."""
    out = None
    for name, feed in feeds:
        part = spend_per_key(feed)
        if with_feed:
            part = part.withColumn("feed", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select(*(["feed"] if with_feed else []), *KEY, "total_cost")


def merged_ad_spend(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Spend per day and tags over all feeds together, with the feed row count."""
    stacked = None
    for _, feed in feeds:
        part = feed.select(F.col("campaign_date").alias("visit_date"), *UTM, "daily_spent")
        stacked = part if stacked is None else stacked.unionByName(part)
    return (stacked.groupBy(*KEY)
            .agg(F.sum("daily_spent").cast("long").alias("total_cost"),
                 F.count(F.lit(1)).alias("feed_rows")))


def campaign_mart(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Attach spend to every funnel group (NULL keys never match).

    ``spend`` is the stacked per-feed spend of :func:`daily_ad_spend`.  A group
    matched by several feed rows has its counts summed once per matching row, as
    a right join followed by re-aggregation does; ``total_cost`` is NULL when no
    feed matches.  Instead of joining and re-aggregating, spend is first reduced
    to (matches, cost) per key, so the funnel is joined one-to-one.
    """
    per_key = (spend.where(F.col("visit_date").isNotNull() & F.col("utm_source").isNotNull()
                           & F.col("utm_medium").isNotNull() & F.col("utm_campaign").isNotNull())
               .groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("_matches"), F.sum("total_cost").cast("long").alias("_cost")))
    j = funnel.join(per_key, list(KEY), "left")
    times = F.coalesce(F.col("_matches"), F.lit(1))
    return j.select(*UTM, "visit_date",
                    (F.col("visitors_count") * times).alias("visitors_count"),
                    F.col("_cost").alias("total_cost"),
                    (F.col("leads_count") * times).alias("leads_count"),
                    (F.col("purchases_count") * times).alias("purchases_count"),
                    (F.col("revenue") * times).alias("revenue"))


def reconciled_mart(funnel: DataFrame, merged_spend: DataFrame) -> DataFrame:
    """Mart variant where spend of all feeds is summed first and spend without
    an attributed group keeps its own row, so total cost equals total spend.

    A funnel group takes the spend of the group with equal keys, all non-NULL
    (an equality with NULL never holds, so a NULL-keyed spend group stays apart);
    every unmatched spend group gets a row with zero counts.
    """
    f = funnel.alias("f")
    s = merged_spend.alias("s")
    j = f.join(s, [F.col(f"f.{c}") == F.col(f"s.{c}") for c in KEY], "full")
    has_funnel = F.col("f.visitors_count").isNotNull()
    zero = F.lit(0).cast("long")
    return j.select(
        *[F.when(has_funnel, F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in UTM],
        F.when(has_funnel, F.col("f.visit_date")).otherwise(F.col("s.visit_date")).alias("visit_date"),
        F.coalesce(F.col("f.visitors_count"), zero).alias("visitors_count"),
        F.col("s.total_cost").alias("total_cost"),
        F.coalesce(F.col("f.leads_count"), zero).alias("leads_count"),
        F.coalesce(F.col("f.purchases_count"), zero).alias("purchases_count"),
        F.coalesce(F.col("f.revenue"), zero).alias("revenue"),
    )


def unattributed_spend(merged_spend: DataFrame, funnel_keys: DataFrame) -> DataFrame:
    """Spend groups whose four keys match no funnel group (NULLs never match)."""
    keys = funnel_keys.select(*KEY).distinct()
    return (merged_spend.join(keys, list(KEY), "left_anti")
            .select(*KEY, "total_cost", "feed_rows"))


def feed_overlap_keys(vk: DataFrame, ya: DataFrame) -> DataFrame:
    """Day and tag keys, all four present, that occur in both feeds."""
    def per_key(feed, name):
        return (feed.where(F.col("campaign_date").isNotNull() & F.col("utm_source").isNotNull()
                           & F.col("utm_medium").isNotNull() & F.col("utm_campaign").isNotNull())
                .groupBy(F.col("campaign_date").alias("visit_date"), *UTM)
                .agg(F.sum("daily_spent").cast("long").alias(name)))
    return per_key(vk, "vk_cost").join(per_key(ya, "ya_cost"), list(KEY))


def order_mart(mart: DataFrame) -> DataFrame:
    """The export order: revenue descending NULLs last, day, visitors
    descending, then the tags."""
    return mart.orderBy(F.col("revenue").desc_nulls_last(), F.col("visit_date").asc_nulls_last(),
                        F.col("visitors_count").desc_nulls_last(), F.col("utm_source").asc_nulls_last(),
                        F.col("utm_medium").asc_nulls_last(), F.col("utm_campaign").asc_nulls_last())
