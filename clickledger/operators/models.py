"""Learned scores and forecasts over the lead and visit history.

Features are built with DataFrame aggregates (one row per visitor or lead) and
the models are Spark ML estimators, so training is distributed as well.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    AD_SOURCES, LOST_STATUS, SALE_STATUS, day_of, epoch_micros, is_paid,
)
from clickledger.operators.attribution import last_paid_click_by_lead
from clickledger.operators.crm import daily_lead_series
from clickledger.operators.quality import normalized_tag
from clickledger.session import stage


def _probability(data: DataFrame, scored: Column, trained: Column, categorical: list[str], numeric: list[str],
                 label: str, out: str, keep: list[str]) -> DataFrame:
    """Fit on the ``trained`` rows of ``data`` and score the ``scored`` ones."""
    # Every stage of the fit reads its rows again, so the features are computed once and stored.
    data = stage(data.select(*keep, label, *categorical, *numeric, scored.alias("_scored"), trained.alias("_trained")),
                 "features")
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=encoded,
                                    handleInvalid="keep"))
    stages += [VectorAssembler(inputCols=[*numeric, *encoded], outputCol="_raw", handleInvalid="keep"),
               StandardScaler(inputCol="_raw", outputCol="features"),
               LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(data.where("_trained"))
    return model.transform(data.where("_scored")).select(*keep, vector_to_array("probability")[1].alias(out))


def visitor_features(sessions: DataFrame) -> DataFrame:
    """One row per visitor id with behaviour features taken from visits only."""
    src = normalized_tag("source")
    med = normalized_tag("medium")
    aggs = [F.count(F.lit(1)).alias("visits"),
            F.count_if(is_paid("medium")).alias("paid_visits"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct(day_of("visit_date")).alias("active_days"),
            F.avg(F.hour("visit_date")).alias("mean_hour"),
            ((F.max(epoch_micros("visit_date")) - F.min(epoch_micros("visit_date"))) / 86_400_000_000.0)
            .alias("span_days"),
            F.count_if(med == "organic").alias("organic_visits")]
    aggs += [F.count_if(src == s).alias(f"from_{s}") for s in (*AD_SOURCES, "google")]
    return sessions.groupBy("visitor_id").agg(*aggs).fillna(0)


def visitor_lead_propensity(sessions: DataFrame, leads: DataFrame,
                            holdout_endings: tuple[str, ...] = ("0", "1", "2", "3")) -> DataFrame:
    """Probability that each visitor leaves a lead, from visit behaviour.

    Trained on visitors whose id does not end in ``holdout_endings``; every
    visitor is scored.
    """
    feats = visitor_features(sessions)
    converted = leads.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct() \
        .withColumn("_lead", F.lit(1.0))
    data = (feats.join(converted, "visitor_id", "left")
            .withColumn("label", F.coalesce("_lead", F.lit(0.0)))
            .withColumn("_holdout", F.substring("visitor_id", -1, 1).isin(*holdout_endings)))
    numeric = [c for c in feats.columns if c != "visitor_id"]
    for c in numeric:
        data = data.withColumn(c, F.log1p(F.col(c).cast("double")))
    return _probability(data, F.lit(True), ~F.col("_holdout"), [], numeric, "label",
                        "lead_probability", ["visitor_id"])


def lead_sale_propensity(sessions: DataFrame, leads: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Probability that each recent lead becomes a sale.

    Labels: sale status 1, lost status 0, others unlabelled.  Leads created
    within ``holdout_days`` before the latest lead are scored; the model trains
    on the labelled leads before them.  Features: learning format, creation
    weekday and hour, and the last paid click's source and medium and the time
    since it.
    """
    credited = (last_paid_click_by_lead(sessions, leads, matched_only=True)
                .select("lead_id", F.col("utm_source").alias("_click_source"),
                        F.col("utm_medium").alias("_click_medium"),
                        ((epoch_micros("created_at") - epoch_micros("visit_date")) / 3_600_000_000.0)
                        .alias("_click_lag_hours")))
    # One scalar: the creation time of the latest lead.
    latest = leads.agg(F.max("created_at")).first()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(holdout_days))
    data = (leads.join(credited, "lead_id", "left")
            .withColumn("_holdout", F.col("created_at") > cutoff)
            .withColumn("label", F.when(F.col("status_id") == SALE_STATUS, 1.0)
                        .when(F.col("status_id") == LOST_STATUS, 0.0))
            .withColumn("format", F.coalesce(normalized_tag("learning_format"), F.lit("unknown")))
            .withColumn("click_source", F.coalesce(normalized_tag("_click_source"), F.lit("none")))
            .withColumn("click_medium", F.coalesce(normalized_tag("_click_medium"), F.lit("none")))
            .withColumn("weekday", F.weekday("created_at").cast("double"))
            .withColumn("hour", F.hour("created_at").cast("double"))
            .withColumn("has_click", F.col("_click_lag_hours").isNotNull().cast("double"))
            .withColumn("click_lag", F.log1p(F.coalesce("_click_lag_hours", F.lit(0.0))))
            .withColumn("has_visitor", F.col("visitor_id").isNotNull().cast("double")))
    return _probability(data, F.col("_holdout"), ~F.col("_holdout") & F.col("label").isNotNull(),
                        ["format", "click_source", "click_medium"],
                        ["weekday", "hour", "has_click", "click_lag", "has_visitor"], "label",
                        "sale_probability", ["lead_id"])


def daily_leads_forecast(leads: DataFrame, horizon: int = 14, half_life_days: float = 14.0) -> DataFrame:
    """Forecast of leads per day for the last ``horizon`` days of the series.

    Fitted on all days before them: a recent level, the mean in which a day counts
    half as much every ``half_life_days``, times how each weekday differs from the
    mean day.  A weekday that the history lacks gets the level itself.
    """
    series = daily_lead_series(leads).withColumn("_wd", F.dayofweek("created_date"))
    last = series.agg(F.max("created_date")).first()[0]
    aged = series.withColumn("_ago", F.datediff(F.lit(last).cast("date"), "created_date") - horizon)
    fit = aged.where("_ago >= 0").withColumn("_weight", F.pow(F.lit(0.5), F.col("_ago") / half_life_days))
    # Two scalars: the recent level and the mean day.
    level, mean = fit.agg(F.sum(F.col("_weight") * F.col("leads")) / F.sum("_weight"), F.avg("leads")).first()
    weekdays = fit.groupBy("_wd").agg((F.avg("leads") / F.lit(mean or 1.0)).alias("_factor"))
    return (aged.where("_ago < 0").join(weekdays, "_wd", "left")
            .select("created_date", (F.lit(level or 0.0) * F.coalesce("_factor", F.lit(1.0))).alias("forecast_leads")))
