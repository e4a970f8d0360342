"""The base table on a nine-loan fixture that exercises every join rule."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from scorewatch.config import MonitorConfig
from scorewatch.plans import audits
from scorewatch.plans import base as B
from scorewatch.sources.tables import SCHEMAS, Sources

K0, K1, K2 = "risk/en-US/1.0.0", "risk/en-US/2.0.0", "risk/en-US/2.0.0/alt"
CONFIG = MonitorConfig(model_start=dt.date(2024, 1, 1))


def ts(month_day: str, hm: str) -> dt.datetime:
    m, d = map(int, month_day.split("-"))
    h, mi = map(int, hm.split(":"))
    return dt.datetime(2024, m, d, h, mi)


def scores(**by_key) -> str:
    keys = {"K0": K0, "K1": K1, "K2": K2}
    return json.dumps({keys[k]: {"score": v} for k, v in by_key.items()})


LOANS = [
    (101, 1, ts("01-02", "10:00"), "current"),
    (102, 2, ts("01-02", "10:00"), "rejected"),
    (103, 3, ts("01-03", "10:00"), "late"),
    (104, 4, ts("01-04", "10:00"), "paid_off"),
    (105, 1, ts("01-04", "10:00"), "current"),
    (106, 1, ts("01-05", "10:00"), "current"),
    (107, 1, ts("01-01", "00:00"), "current"),
    (108, 99, ts("01-05", "10:00"), "current"),
    (109, 1, ts("01-06", "10:00"), "charged_off"),
]
DECISIONS = [
    (1, 101, ts("01-02", "11:00"), scores(K1=0.90)),
    (2, 101, ts("01-03", "11:00"), scores(K1=0.01)),
    (3, 102, ts("01-02", "10:00"), scores(K2=0.20)),
    (4, 103, ts("01-03", "11:00"), scores(K1=0.05, K2=0.80)),
    (5, 104, ts("01-04", "11:00"), scores(K1=0.60)),
    (6, 105, ts("01-04", "11:00"), scores(K1=0.70)),
    (7, 105, ts("01-05", "11:00"), scores(K0=0.50)),
    (8, 106, ts("01-05", "09:00"), scores(K1=0.70)),
    (9, 107, ts("01-02", "09:00"), scores(K1=0.70)),
    (10, 108, ts("01-05", "11:00"), scores(K1=0.70)),
    (11, 109, ts("01-06", "11:00"), scores(K1=0.02)),
    (12, 109, ts("01-06", "11:00"), scores(K1=0.30)),
]
# loan_id: (issued, high confidence, label, score)
EXPECTED = {
    101: (1, 0, 0, 0.01),
    102: (0, 1, 1, 0.20),
    103: (1, 0, 0, 0.05),
    104: (1, 1, 0, 0.60),
    105: (1, 0, 0, None),
    106: (1, 0, 0, None),
    109: (1, 0, 0, 0.30),
}


@pytest.fixture(scope="module")
def sources(spark):
    t0 = dt.datetime(2024, 1, 1)
    frames = {
        "loans": [
            (i, i, c, t, t, s, "CA", "ach", Decimal("100.00"), 10000, t) for i, c, t, s in LOANS
        ],
        "customer_applications": [(i, 1, "installment", "web", t0) for i in range(101, 111)],
        "customers": [(1, False, t0, "CA"), (2, True, t0, "CA"), (3, None, t0, "CA"), (4, False, t0, "CA")],
        "customer_fraud_reasons": [(1, 2, 1, "ops", None, t0), (2, 2, 2, "ops", None, t0)],
        "confirmed_fraud_logs": [(1, 4, "analyst", "made-up note", t0), (2, 4, "analyst", "made-up note", t0)],
        "fraud_decisions": [(i, a, t, "approve", j) for i, a, t, j in DECISIONS],
    }
    return Sources.of(spark, **{k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})


def test_base_table(sources):
    rows = {r.loan_id: r for r in B.base_table(sources, CONFIG).collect()}
    assert set(rows) == set(EXPECTED)
    for loan, (issued, high, label, score) in EXPECTED.items():
        r = rows[loan]
        assert (r.issued, r.high_confidence_fraud_indicator, r.suspected_fraud) == (issued, high, label)
        assert r.score_5 == score, loan


def test_scored_table(sources):
    rows = {r.loan_id: r.prediction for r in B.scored_table(sources, CONFIG).collect()}
    assert rows == {101: 0, 102: 1, 103: 0, 104: 1, 109: 1}


def test_log_duplicates_repeat_loans(sources):
    monitored = B.monitored_loans(sources, CONFIG)
    ids = sorted(r.loan_id for r in B.log_copies(monitored).collect())
    assert ids == sorted(list(EXPECTED) + [104])


def test_latest_decision_rules(sources):
    rows = {r.loan_id: r for r in B.latest_decision_per_loan(sources, CONFIG).collect()}
    assert rows[101].decision_id == 2
    assert rows[102].decision_id == 3 and rows[102].score == 0.20
    assert rows[103].score_old == 0.05 and rows[103].score == 0.05
    assert rows[105].decision_id == 7 and rows[105].score is None
    assert rows[106].decision_id is None
    assert rows[109].decision_id == 12


def test_unscored_reasons_and_dropped(sources):
    monitored = B.monitored_loans(sources, CONFIG)
    reasons = {r.loan_id: r.reason for r in audits.unscored_loan_reasons(monitored, CONFIG).collect()}
    assert reasons == {105: "latest_decision_unscored", 106: "only_earlier_decisions"}
    dropped = {r.loan_id: r.reason for r in audits.dropped_loans(sources, CONFIG).collect()}
    assert dropped == {107: "before_launch", 108: "missing_customer"}
