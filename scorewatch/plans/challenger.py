"""A new fraud score learned from past loans, to tell whether retraining pays.

The model is a logistic regression on what was known at a loan's chosen decision: all scores of its
application so far, the amount, the product, the channel and the identity tier.  Labels, the loan's
later status and ids are never inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import midnight
from ..operators.latest import latest_per_key
from ..operators.metrics import Roles, evaluate
from ..sources.tables import Sources
from .audits import TIER_COLUMNS, tier_name
from .base import decisions_since_launch, with_scores
from .labels import with_first_reason

# Scores are expected from 0 to 1; a few far outside must not drown all others.
LARGEST_SCORE = 100.0
NUMBERS = ("score", "log_score", "log_highest", "log_mean", "log_decisions", "log_amount", "no_amount")
CATEGORIES = ("product_type", "channel", "tier")
# Far more places than there are values of the categories, so that few share one.
HASHED_PLACES = 256


def tame(score: Column) -> Column:
    return F.greatest(F.least(score, F.lit(LARGEST_SCORE)), F.lit(0.0))


def log_of(score: Column) -> Column:
    """Tells small scores apart, among which most loans lie."""
    return F.ln(tame(score) + 0.001)


def score_history(sources: Sources, config: MonitorConfig) -> DataFrame:
    """Per application: its decisions since launch, and their highest and mean score.

    A loan's chosen decision is the latest of its application, so none of these come after it.
    """
    decisions = decisions_since_launch(sources["fraud_decisions"], config)
    read = with_scores(decisions.select("customer_application_id", "model_scores"), config)
    usable = F.when(S.is_usable(F.col("score")), tame(F.col("score")))
    return read.groupBy("customer_application_id").agg(
        F.count(F.lit(1)).alias("decisions"), F.max(usable).alias("highest"), F.avg(usable).alias("mean")
    )


def tiers_at_decision(scored: DataFrame, sources: Sources) -> DataFrame:
    """Per application: the identity tier that was the newest at its chosen decision."""
    decided = scored.groupBy("customer_application_id").agg(F.max("decision_time").alias("decision_time"))
    known = sources["verification_decisions"].join(decided, "customer_application_id").where("created_at <= decision_time")
    newest = latest_per_key(known, "customer_application_id", ["created_at", "id"], TIER_COLUMNS)
    return newest.select("customer_application_id", tier_name().alias("tier"))


def loan_features(scored: DataFrame, sources: Sources, config: MonitorConfig) -> DataFrame:
    """The scored loans with the model's inputs and ``reason_time``, when fraud was first recorded."""
    channels = sources["customer_applications"].select(F.col("id").alias("customer_application_id"), "channel")
    rows = with_first_reason(scored, sources, "left")
    for known in (score_history(sources, config), tiers_at_decision(scored, sources), channels):
        rows = rows.join(known, "customer_application_id", "left")
    score = F.col(config.score)
    amount = F.greatest(F.col(config.amount).cast("double"), F.lit(0.0))
    return rows.select(
        "loan_id", config.event_time, config.score, config.label, F.col("_reason.created_at").alias("reason_time"),
        tame(score).alias("score"),
        log_of(score).alias("log_score"),
        log_of(F.coalesce("highest", score)).alias("log_highest"),
        log_of(F.coalesce("mean", score)).alias("log_mean"),
        F.log1p(F.coalesce("decisions", F.lit(0))).alias("log_decisions"),
        F.log1p(F.coalesce(amount, F.lit(0.0))).alias("log_amount"),
        amount.isNull().cast("double").alias("no_amount"),
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in CATEGORIES],
    )


def fit_challenger(features: DataFrame, labelled_by: dt.date) -> PipelineModel:
    """The model learned from all rows, with the fraud labels recorded before ``labelled_by``.

    With one label only, its score is constant.
    """
    known = F.coalesce(F.col("reason_time") < midnight(labelled_by), F.lit(False)).cast("double")
    stages = [
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="hashed", numFeatures=HASHED_PLACES),
        VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
        LogisticRegression(labelCol="known_fraud", regParam=0.0005, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(features.withColumn("known_fraud", known))


def challenger_scores(model: PipelineModel, features: DataFrame, config: MonitorConfig) -> DataFrame:
    """Each loan with its present score, its label and ``challenger_score``."""
    fraud = vector_to_array("probability")[1]
    return model.transform(features).select("loan_id", config.score, config.label, fraud.alias("challenger_score"))


def compare_scores(scores: DataFrame, config: MonitorConfig) -> DataFrame:
    """ROC AUC and average precision of both scores over the same loans."""
    both = scores.select(
        config.label,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(c).alias("score")) for c in (config.score, "challenger_score")])
        ),
    )
    flagged = both.withColumn("flagged", F.lit(0))
    roles = Roles(label=config.label, prediction="flagged", score="score", amount=None)
    return evaluate(flagged, ["score_name"], ["rows", "positives", "auc_roc", "auc_pr"], roles)
