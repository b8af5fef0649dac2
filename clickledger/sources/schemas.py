"""Declared schemas of the raw inputs.

Reading with a declared schema keeps ids such as ``lead_id`` as text (leading
zeros matter) and makes a drifting upstream file fail loudly instead of being
silently re-inferred.
"""

from pyspark.sql import types as T

SESSIONS = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LEADS = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("learning_format", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LEAD_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("learning_format", T.StringType()),
])

AD_SPEND = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("campaign_date", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("daily_spent", T.LongType()),
])

BY_TABLE = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_changes": LEAD_CHANGES,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}
