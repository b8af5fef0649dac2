"""Held-out accuracy of the learned scores and the lead forecast at sf0.1."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickledger.operators import models as operators
from clickledger.plans import models
from clickledger.sources import schemas
from clickledger.sources.tables import Tables


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return str(data_dir / "sf0.1")


def test_visitor_propensity_beats_chance_on_held_out_visitors(spark, tables_dir):
    scores = models.visitor_lead_propensity(spark, tables_dir)
    t = Tables(spark, tables_dir)
    assert scores.count() == t.sessions.select("visitor_id").distinct().count()
    assert scores.where((F.col("lead_probability") < 0) | (F.col("lead_probability") > 1)).count() == 0
    labels = t.leads.select("visitor_id").distinct().withColumn("label", F.lit(1.0))
    held = (scores.where(F.substring("visitor_id", -1, 1).isin("0", "1", "2", "3"))
            .join(labels, "visitor_id", "left").fillna(0.0, ["label"]))
    auc = BinaryClassificationEvaluator(rawPredictionCol="lead_probability", labelCol="label").evaluate(held)
    assert auc >= 0.62


def test_sale_propensity_on_held_out_leads(spark, tables_dir):
    scores = models.lead_sale_propensity(spark, tables_dir)
    t = Tables(spark, tables_dir)
    assert scores.select("lead_id").distinct().count() == scores.count()
    labels = t.leads.select("lead_id", F.when(F.col("status_id") == 142, 1.0)
                            .when(F.col("status_id") == 143, 0.0).alias("label")).where("label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="sale_probability", labelCol="label") \
        .evaluate(scores.join(labels, "lead_id"))
    assert auc >= 0.58


@pytest.mark.parametrize("model", [operators.visitor_lead_propensity, operators.lead_sale_propensity])
def test_fits_do_not_read_the_visits_again(spark, model):
    start, read = dt.datetime(2023, 6, 1), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = [start + dt.timedelta(days=n) for n in range(60)]
    visits = spark.createDataFrame([(f"{n:02}", t, None, "vk", "cpc", None, None, t) for n, t in enumerate(days)], schemas.SESSIONS)
    leads = spark.createDataFrame([(str(n), f"{n:02}", t, None, None, 142 + n // 2 % 2, None, t)
                                   for n, t in enumerate(days) if n % 2], schemas.LEADS)
    scores = model(visits.mapInArrow(counted, schemas.SESSIONS), leads).collect()
    assert len(scores) == (60 if model is operators.visitor_lead_propensity else 15)
    # The timelines of leads take two reads, whatever the number of steps in the fit.
    assert read.value == (60 if model is operators.visitor_lead_propensity else 120)
