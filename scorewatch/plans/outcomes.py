"""How the decisions taken on applications turned out, whether or not a loan followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import after_launch, bucket_of
from ..operators.flags import customer_flags
from ..operators.latest import latest_per_key
from ..operators.metrics import Roles, evaluate
from ..operators.skew import hot_keys, salted_join
from ..sources.tables import Sources
from .base import decision_times, with_scores

# The one decision that lets an application through; all others hold it back.
APPROVED = "approve"
OUTCOME_METRICS = (
    "precision", "recall", "f1score", "auc_pr", "auc_roc", "fraud_rate", "avg_score", "false_positive_rate",
)


def decided_applications(sources: Sources, config: MonitorConfig) -> DataFrame:
    """Applications since launch of known customers with their last decision.

    ``held`` is 1 unless the decision was to approve, ``score`` is the decision's score, and the
    configured label tells whether fraud was found later.  Applications without a usable score are
    left out.
    """
    latest = latest_per_key(
        decision_times(sources["fraud_decisions"], config, "decision"), "customer_application_id",
        ["decision_time", "decision_id"], ["decision", "model_scores"],
    )
    applications = sources["customer_applications"].where(after_launch(F.col("created_at"), config.model_start)).select(
        F.col("id").alias("customer_application_id"), "customer_id", "created_at"
    )
    flags = customer_flags(sources["customers"], sources["customer_fraud_reasons"], sources["confirmed_fraud_logs"])
    hot = hot_keys(applications.groupBy("customer_id").count(), "customer_id")
    decided = with_scores(applications.join(latest, "customer_application_id"), config).where(S.is_usable(F.col("score")))
    held = F.when(F.col("decision") == APPROVED, 0).otherwise(1)
    return salted_join(decided.drop("model_scores"), flags, "customer_id", hot, row_id="customer_application_id").withColumn(
        "held", held
    )


def decision_outcomes(sources: Sources, config: MonitorConfig) -> DataFrame:
    """Per month of application: how well the decisions and their scores told fraud from the rest."""
    cases = decided_applications(sources, config).withColumn("created_month", bucket_of(F.col("created_at"), "month"))
    roles = Roles.of(config, prediction="held", score="score", amount=None)
    found = evaluate(cases, ["created_month"], ["rows", *OUTCOME_METRICS], roles)
    return found.withColumnRenamed("rows", "applications").orderBy("created_month")
