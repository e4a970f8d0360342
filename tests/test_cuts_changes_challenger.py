"""Calibration, drivers of change, cut backtest and challenger model, on made-up rows or altered tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff_rows
from scorewatch.config import MonitorConfig, Period
from scorewatch.plans import base, challenger, changes, cuts, history
from scorewatch.plans.versions import compare_versions
from scorewatch.sources.tables import BASE_TABLES, Sources, read_sources

CONFIG = MonitorConfig(as_of=dt.date(2020, 7, 1))


def fitted(spark, rows):
    df = spark.createDataFrame(rows, "score_5 double, suspected_fraud int")
    found = cuts.score_calibration(df, CONFIG).orderBy("score").collect()
    return [(r.loans, r.positives, round(r.fraud_probability, 12)) for r in found]


def test_calibration_pools_scores_whose_risk_falls(spark):
    rows = [(0.1, 0), (0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.4, 1), (0.4, 0), (0.5, 1)]
    wanted = [(2, 0, 0.0), (1, 1, round(1 / 3, 12)), (2, 0, round(1 / 3, 12)), (2, 1, 0.5), (1, 1, 1.0)]
    assert fitted(spark, rows) == wanted
    # Only the order of the scores counts, even if some are infinite.
    stretched = {0.1: float("-inf"), 0.2: -3.0, 0.3: 0.0, 0.4: 1e9, 0.5: float("inf")}
    assert fitted(spark, [(stretched[s], y) for s, y in rows]) == wanted
    assert fitted(spark, []) == []


def test_parts_of_a_change_add_up_to_it(spark):
    new, old = dt.datetime(2020, 6, 15), dt.datetime(2020, 5, 15)
    rows = [(old, "a", 1, 0.2), (old, "a", 0, 0.1), (old, None, 0, 0.3), (new, "a", 1, 0.6), (new, "b", 0, 0.1)]
    df = spark.createDataFrame(rows, "created_date timestamp_ntz, state string, suspected_fraud int, score_5 double")
    df = df.withColumns({"prediction": F.lit(0), "loan_amount": F.lit(1.0)})
    periods = Period("later", ("as_of", -30), ("as_of", 0)), Period("earlier", ("as_of", -60), ("as_of", -30))
    run = lambda d: changes.change_drivers(d, CONFIG, *periods, ["state"], ["fraud_rate", "avg_score"]).collect()
    found = {(r.metric, r.segment): (r.within_change, r.mix_change) for r in run(df)}
    assert len(found) == 6
    for metric, change in (("fraud_rate", 1 / 2 - 1 / 3), ("avg_score", 0.35 - 0.2)):
        assert abs(sum(sum(v) for k, v in found.items() if k[0] == metric) - change) < 1e-12
    assert found["fraud_rate", None][0] == found["fraud_rate", "b"][0] == 0
    assert abs(found["fraud_rate", "a"][0] - (2 / 3 + 1 / 2) / 2 * 0.5) < 1e-12
    alone = run(df.where(F.col("created_date") == new))
    assert len(alone) == 4 and all(r.within_change is None and r.mix_change is None for r in alone)


def test_best_cut_takes_the_lowest_of_equals(spark):
    rows = [("x", 0, 0, 5), ("x", 30, 2, 0), ("y", 40, 0, 3), ("z", 0, 4, 1), ("w", 2, 1, 4), ("w", 9, 1, 0)]
    counts = spark.createDataFrame(rows, "g string, step int, fraud long, clean long")
    found = {r.g: r.cut for r in cuts.best_steps(counts, "g", 5).collect()}
    # No fraud at all gives the fixed cut; with fraud below all cuts, every cut is equally bad.
    assert found == {"x": 1, "y": 5, "z": 1, "w": 3}


def test_what_comes_later_changes_no_earlier_cut(spark):
    sources = read_sources(spark, data_dir("odd"))
    months = history.month_starts(dt.date(2019, 3, 1), dt.date(2019, 8, 1))
    known = {name: sources[name] for name in BASE_TABLES}
    known["loans"] = known["loans"].where("created_date < '2019-08-02'")
    for name in ("fraud_decisions", "customer_fraud_reasons"):
        known[name] = known[name].where("created_at < '2019-08-02'")
    cut = lambda s: [(r.month, r.threshold) for r in cuts.threshold_backtest(s, CONFIG, months).collect()]
    assert cut(sources) == cut(Sources.of(spark, **known)) and len(cut(sources)) == 6


def test_versions_without_common_loans_are_listed(spark):
    rows = [(1, 0.01, 0.2, None), (0, 0.01, 0.02, float("nan")), (0, None, 0.3, 0.4)]
    loans = spark.createDataFrame(rows, "suspected_fraud int, score_retired double, score_5_old double, score_5_new double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in compare_versions(loans, CONFIG).collect()}
    assert found["retired", "old"] == (2, 1, 0.5, 1.0, 0.5, 1.0, 1)
    assert found["retired", "new"] == (0, 0, None, None, None, None, 0)
    assert found["old", "new"] == (1, 0, None, None, None, None, 0)


@pytest.fixture(scope="module")
def past(spark):
    sources = read_sources(spark, data_dir("odd"))
    rows = challenger.loan_features(base.scored_loans(sources, CONFIG), sources, CONFIG)
    return rows.where("created_date < '2019-11-01'").checkpoint()


def test_challenger_learns_from_labels_known_by_then(spark, past):
    day = dt.date(2020, 1, 1)
    scores = challenger.challenger_scores(challenger.fit_challenger(past, day), past, CONFIG)
    quality = {r.score_name: r for r in challenger.compare_scores(scores, CONFIG).collect()}
    assert quality["challenger_score"].auc_roc > quality["score_5"].auc_roc - 0.02
    late = F.col("reason_time") >= F.lit(day)
    changed = past.withColumn("reason_time", F.when(~late, F.col("reason_time")))
    again = challenger.challenger_scores(challenger.fit_challenger(changed, day), past, CONFIG)
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert diff_rows(rows(again), rows(scores)) is None


def test_challenger_is_constant_with_one_label(past):
    model = challenger.fit_challenger(past, dt.date(2000, 1, 1))
    assert challenger.challenger_scores(model, past, CONFIG).select("challenger_score").distinct().count() == 1
