"""Earlier reports against reports over what was recorded then, and resampling against brute force."""

import datetime as dt

import numpy as np

from compare import data_dir, diff_rows
from scorewatch import jobs
from scorewatch.config import MonitorConfig, Period
from scorewatch.plans import base, history, intervals, reports
from scorewatch.plans.intervals import change_intervals
from scorewatch.sources.tables import BASE_TABLES, Sources, read_sources


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_month_starts_stay_inside_their_bounds():
    found = history.month_starts(dt.date(2018, 11, 2), dt.date(2019, 2, 1))
    assert found == [dt.date(2018, 12, 1), dt.date(2019, 1, 1), dt.date(2019, 2, 1)]


def test_snapshots_equal_reports_over_what_was_recorded_by_then(spark, workdir):
    root = data_dir("odd")
    found = rows(jobs.report_backfill_into(spark, root, f"{workdir}/history"))
    assert {r[0] for r in found} <= set(history.month_starts(dt.date(2018, 10, 1), dt.date(2020, 7, 1)))
    tables, config = read_sources(spark, root), MonitorConfig()
    for day in (dt.date(2018, 11, 1), dt.date(2019, 8, 1), dt.date(2020, 7, 1)):
        known = {name: tables[name] for name in BASE_TABLES}
        known["loans"] = known["loans"].where(f"created_date < '{day}'")
        for name in ("fraud_decisions", "customer_fraud_reasons"):
            known[name] = known[name].where(f"created_at < '{day}'")
        then = reports.metrics_over_time(base.scored_loans(Sources.of(spark, **known), config), config)
        assert diff_rows([r[1:] for r in found if r[0] == day], rows(then)) is None
    assert diff_rows(rows(jobs.report_backfill_into(spark, root, f"{workdir}/history")), found) is None


def made_up_loans():
    """Loans of 60 customers in two periods; all loans of a customer have the same label."""
    draw = np.random.default_rng(3)
    out = []
    for customer in range(60):
        fraud = int(draw.random() < 0.3)
        for _ in range(draw.integers(1, 5)):
            score = round(float(draw.beta(2 + fraud, 5)), 2)
            day = dt.datetime(2020, 1, 1) + dt.timedelta(days=int(draw.integers(0, 60)))
            out.append((customer, day, score, fraud, int(score > 0.3), float(draw.integers(1, 9) * 100)))
    return out


def test_intervals_match_brute_force_resampling(spark):
    loans = made_up_loans()
    config = MonitorConfig(as_of=dt.date(2020, 3, 1))
    schema = "customer_id long, created_date timestamp_ntz, score_5 double, suspected_fraud int, prediction int, loan_amount double"
    later, earlier = Period("later", ("as_of", -30), ("as_of", 0)), Period("earlier", ("as_of", -60), ("as_of", -30))
    df = spark.createDataFrame(loans, schema)
    found = {r.metric: r for r in change_intervals(df, config, later, earlier).collect()}
    assert len(found) == 10

    a = np.array([(c, (d - dt.datetime(2020, 1, 1)).days >= 30, s, y, p, x) for c, d, s, y, p, x in loans])
    values = {
        "fraud_rate": lambda w, y, p, x: (w * y).sum() / w.sum(),
        "recall": lambda w, y, p, x: (w * y * p).sum() / max((w * y).sum(), 1),
        "fraudmissed_dollar": lambda w, y, p, x: (w * y * (1 - p) * x).sum(),
    }
    draw = np.random.default_rng(9)
    weights = [np.ones(60), *(np.bincount(draw.integers(0, 60, 60), minlength=60) for _ in range(20_000))]
    for metric, value in values.items():
        changes = []
        for w in weights:
            w = w[a[:, 0].astype(int)]
            now, then = (value(w[side], *a[side][:, 3:].T) for side in (a[:, 1] == 1, a[:, 1] == 0))
            changes.append(now - then)
        got = found[metric]
        assert abs(got.change - changes[0]) < 1e-9
        low, high = np.quantile(changes[1:], [0.01, 0.04]), np.quantile(changes[1:], [0.96, 0.99])
        assert low[0] <= got.lower <= low[1] and high[0] <= got.upper <= high[1]


def test_every_resample_is_ranked_exactly_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(intervals, "CELLS_PER_RANGE", 20)
    draw = np.random.default_rng(5)
    # Made-up customers; a third of them share one score, which fills several ranges.
    cells = [
        (period, int(draw.integers(-(2**62), 2**62)), 0.25 if i % 3 == 0 else round(float(draw.random()), 2), int(draw.random() < 0.3))
        for period in ("earlier", "later")
        for i in range(200)
    ]
    df = spark.createDataFrame(cells, "period string, _key long, _s double, _pos long").selectExpr(
        "*", "1 - _pos AS _neg", "IF(_s > 0.5, _pos, 0) AS _tp", "IF(_s > 0.5, 1 - _pos, 0) AS _fp", "IF(_s > 0.5, 0, _pos) AS _fn",
        "IF(_s > 0.5, 0, 1 - _pos) AS _tn", "_s AS _sum_s", "CAST(NULL AS DOUBLE) AS _sum_large_s",
    )
    dealt = intervals.with_pieces(df).groupBy("period", "_b", "_piece").count().collect()
    assert max(r["count"] for r in dealt) <= 2 * 20
    found = intervals.resampled_metrics(df, ["n", "avg_score", "auc_roc", "auc_pr"], 10).collect()
    assert len(found) == 20
    for r in found:
        mine = [c for c in cells if c[0] == r.period]
        s, y = np.array([c[2] for c in mine]), np.array([c[3] for c in mine])
        w = intervals.copies(np.array([c[1] for c in mine]), 0, 10)[:, r.resample]
        pos, neg = w * y, w * (1 - y)
        roc = (pos[:, None] * neg * ((s[:, None] > s) + 0.5 * (s[:, None] == s))).sum() / (pos.sum() * neg.sum())
        over = s[:, None] <= s
        pr = sum(p * (over[i] @ pos) / (over[i] @ w) for i, p in enumerate(pos) if p) / pos.sum()
        assert np.allclose([r.n, r.avg_score, r.auc_roc, r.auc_pr], [w.sum(), w @ s / w.sum(), roc, pr], atol=1e-12)


def test_customers_are_drawn_as_with_replacement():
    drawn = intervals.copies(np.arange(2000), 0, 1000)
    shares = [float((drawn == k).mean()) for k in range(4)]
    assert np.allclose(shares, [0.3679, 0.3679, 0.1839, 0.0613], atol=0.002)
    assert np.array_equal(intervals.copies(np.arange(2000), 100, 10), drawn[:, 100:110])
    assert abs(np.corrcoef(drawn[:, :8].T) - np.eye(8)).max() < 0.12


def test_no_interval_without_rows(spark):
    config = MonitorConfig(as_of=dt.date(2020, 3, 1))
    df = base.scored_loans(read_sources(spark, data_dir("odd")), config).limit(0)
    later, _, earlier = config.periods
    found = change_intervals(df, config, later, earlier, resamples=10).collect()
    assert len(found) == 10 and all(r.change is None and r.lower is None and r.upper is None for r in found)
