"""How likely each open deal is to be won, learned from what became of deals that were open earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.expressions import DateLike, date_lit, to_date
from tallyframe.operators.history import TRACKED_FIELDS, field_spans
from tallyframe.operators.relational import stage_result
from tallyframe.sources.tables import Sources

CUTOFF = "2025-12-31"
HORIZON = 180
# Deals are looked at on this many past days, this many days apart.
PAST_DAYS = 24
DAYS_APART = 30
NEVER = 3000  # days since a change that has not happened
MEASURES = ["changes", "stage_changes", "since_change", "since_stage_change", "age", "changed", "stage_changed", "due"]


def _on_days(spans: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each span once for every one of the few ``days`` in it, as column ``day``."""
    within = F.filter(F.array(*map(date_lit, days)), lambda day: (day >= F.col("first_day")) & (
        F.col("last_day").isNull() | (day <= F.col("last_day"))))
    return spans.withColumn("day", F.explode(within)).drop("first_day", "last_day")


def _changes_by(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per deal and day: on how many days up to it the deal, and its stage, had changed, and when last.

    Days are counted rather than rows, so rows delivered twice count once. Changes are
    reduced to one row per deal and interval between ``days`` before they are carried on to later days.
    """
    changed = F.col("createddate").cast("date")
    later = F.filter(F.array(*map(date_lit, sorted(days))), lambda day: day >= F.col("changed_day"))
    per_day = history.groupBy("opportunity_id", changed.alias("changed_day")).agg(F.max(F.col("field") == "StageName").alias("stage"))
    on_stage = F.when(F.col("stage"), F.col("changed_day"))
    between = (per_day.withColumn("days", later).where(F.size("days") > 0).groupBy("opportunity_id", "days")
               .agg(F.count("*").alias("changes"), F.count(on_stage).alias("stage_changes"),
                    F.max("changed_day").alias("last_change"), F.max(on_stage).alias("last_stage_change")))
    return (between.withColumn("day", F.explode("days")).groupBy("opportunity_id", "day")
            .agg(F.sum("changes").alias("changes"), F.sum("stage_changes").alias("stage_changes"),
                 F.max("last_change").alias("last_change"), F.max("last_stage_change").alias("last_stage_change")))


def open_deals(history: DataFrame, spans: DataFrame, days: list[dt.date]) -> DataFrame:
    """Deals neither won nor lost on each of the ``days``, with what was known of them on that day."""
    deals = _on_days(spans, days).where("stage IS NULL OR stage NOT IN ('Closed Won', 'Closed Lost')")
    known = deals.join(_changes_by(history, days), ["opportunity_id", "day"], "left")

    def count(name: str) -> Column:
        return F.log1p(F.coalesce(F.col(name), F.lit(0)))

    def since(name: str) -> Column:
        return F.log1p(F.coalesce(F.datediff("day", name), F.lit(NEVER)))

    due = F.col("close_date") > F.date_sub("day", 30)
    return known.select(
        "opportunity_id", "day", F.coalesce(F.nullif("stage", F.lit("")), F.lit("none")).alias("stage"),
        count("changes").alias("changes"), count("stage_changes").alias("stage_changes"),
        since("last_change").alias("since_change"), since("last_stage_change").alias("since_stage_change"),
        F.log1p(F.datediff("day", "created_date")).alias("age"),
        F.col("last_change").isNotNull().cast("double").alias("changed"),
        F.col("last_stage_change").isNotNull().cast("double").alias("stage_changed"),
        F.coalesce(due, F.lit(False)).cast("double").alias("due"))


def win_probability(spark: SparkSession, data_dir: str, cutoff: DateLike = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Each deal open on ``cutoff`` with its probability of being won ``horizon`` days later.

    A logistic regression learns from the deals that were open on 24 earlier days, the last of them ``horizon``
    days before ``cutoff``, so every outcome it sees was known by then. What it knows of a deal are its
    stage, age and close date, and how often and how recently it had changed. Where no deal was won yet, or none was open,
    all deals get the same small share.
    """
    src, end = Sources(spark, data_dir), to_date(cutoff)
    spans = stage_result(field_spans(src.field_history, src.opportunity, tuple(
        f for f in TRACKED_FIELDS if f.name in ("stage", "close_date"))), "deal-spans")
    past = [end - dt.timedelta(days=horizon + DAYS_APART * k) for k in range(PAST_DAYS)]
    won = (_on_days(spans.where("stage = 'Closed Won'"), [day + dt.timedelta(days=horizon) for day in past])
           .select("opportunity_id", F.date_sub("day", horizon).alias("day"), F.lit(1.0).alias("won")))
    seen = stage_result(open_deals(src.field_history, spans, past).join(won, ["opportunity_id", "day"], "left")
                        .fillna(0.0, ["won"]), "past-deals")
    deals = open_deals(src.field_history, spans, [end])
    wins, rows = seen.agg(F.coalesce(F.sum("won"), F.lit(0.0)), F.count("*")).first()
    if wins in (0, rows):
        return deals.select("opportunity_id", F.lit((wins + 0.5) / (rows + 1)).alias("win_probability"))
    features = Pipeline(stages=[
        StringIndexer(inputCol="stage", outputCol="stage_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="stage_number", outputCol="stage_flags", handleInvalid="keep"),
        VectorAssembler(inputCols=[*MEASURES, "stage_flags"], outputCol="features"),
    ]).fit(seen)
    model = LogisticRegression(labelCol="won", regParam=0.0005, maxIter=50).fit(features.transform(seen))
    # Written out, since a fitted model drags its training session along and can't always be sent to executors.
    weighted = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, model.coefficients.tolist())), lambda x, weight: x * weight)
    odds = F.exp(F.aggregate(weighted, F.lit(model.intercept), lambda total, x: total + x))
    return features.transform(deals).select("opportunity_id", (1 - 1 / (1 + odds)).alias("win_probability"))
