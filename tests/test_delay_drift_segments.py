"""Label delay, start of drift and weak segments on made-up rows, against hand or brute force."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from scorewatch.config import MonitorConfig
from scorewatch.plans.drift import drift_onset
from scorewatch.plans.labels import label_delay
from scorewatch.plans.segments import DIMENSIONS, weakest_segments
from scorewatch.sources.tables import Sources


def test_young_loans_count_only_while_they_are_watched(spark):
    day = lambda n, hour=0: dt.datetime(2020, 1, 1) + dt.timedelta(days=n, hours=hour)
    config = MonitorConfig(as_of=dt.date(2020, 1, 11))
    # Watched for 10, 10, 3 and 9 full days; labelled after 2 days, before the loan, never, and too late.
    loans = [(1, 1, day(0)), (2, 2, day(0)), (3, 3, day(7)), (4, 4, day(0, 12)), (5, 5, day(10))]
    reasons = [(1, 1, 7, day(1, 5)), (2, 2, 7, day(-5)), (3, 4, 7, day(30))]
    scored = spark.createDataFrame(loans, "loan_id long, customer_id long, created_date timestamp_ntz")
    schema = "id long, customer_id long, customer_fraud_reason_type_id long, created_at timestamp_ntz"
    sources = Sources.of(spark, loans=scored, customer_fraud_reasons=spark.createDataFrame(reasons, schema))
    found = [tuple(r) for r in label_delay(scored, sources, config).collect()]
    assert [r[:3] for r in found] == [(0, 4, 1), (1, 3, 0), (2, 3, 1), (3, 2, 0), *((n, 1, 0) for n in range(4, 10))]
    late = 1 - 3 / 4 * 2 / 3
    assert [round(r[3], 12) for r in found] == [0.25, 0.25] + [round(late, 12)] * 8
    assert abs(found[0][4] - 0.25 / late) < 1e-12 and found[-1][4] == 1
    assert label_delay(scored.limit(0), sources, config).count() == 0


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    draw = random.Random(6)
    weeks = [dt.date(2019, 1, 7) + dt.timedelta(weeks=i) for i in range(60)]
    rows = [(w, (i >= 40) * 2 + draw.random(), draw.random(), 3.0, None if i else 1.0) for i, w in enumerate(weeks)]
    df = spark.createDataFrame(rows, "week date, shifted double, noise double, constant double, single double")
    found = {r.metric: r for r in drift_onset(df, "week", ["shifted", "noise", "constant", "single"]).collect()}
    assert found["shifted"].drifted and found["shifted"].start_week == weeks[40]
    assert found["shifted"].mean_after - found["shifted"].mean_before > 1.5
    for name in ("noise", "constant", "single"):
        assert not found[name].drifted and found[name].start_week is None and found[name].mean_before is None
    assert found["constant"].statistic == found["single"].statistic == 0


def brute_segments(rows):
    groups = defaultdict(list)
    for values, y, s in rows:
        for k in range(5):
            for fixed in combinations(range(4), k):
                groups[fixed, tuple(values[i] for i in fixed)].append((y, s))
    auc = {}
    for key, members in groups.items():
        pos, neg = [s for y, s in members if y], [s for y, s in members if not y]
        if len(pos) >= 20 and len(neg) >= 20:
            auc[key] = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    out = {}
    for (fixed, values), mine in auc.items():
        given = dict(zip(fixed, values))
        wider = [auc[w, tuple(given[i] for i in w)] for k in range(len(fixed)) for w in combinations(fixed, k)]
        if wider and all(mine < w - 0.02 for w in wider):
            out[",".join(DIMENSIONS[i] for i in fixed), *(given.get(i) for i in range(4))] = (mine, auc[(), ()] - mine)
    return out


def test_weak_segments_equal_full_enumeration(spark):
    draw = random.Random(12)
    rows = []
    for _ in range(4000):
        values = (draw.choice(["a", "b"]), draw.choice(["web", None]), draw.choice(["NY", "ny", "CA"]), draw.choice(["x", "y"]))
        y = int(draw.random() < 0.3)
        planted = values[:3] == ("b", None, "ny")  # here the score tells nothing
        rows.append((values, y, round(draw.random() if planted else draw.betavariate(2 + 2 * y, 4), 2)))
    df = spark.createDataFrame(
        [(*v, y, s, int(s > 0.4), 1.0) for v, y, s in rows],
        "product_type string, channel string, state string, payment_method string, "
        "suspected_fraud int, score_5 double, prediction int, loan_amount double",
    )
    found = {tuple(r)[:5]: (r.auc_roc, r.auc_gap) for r in weakest_segments(df, MonitorConfig()).collect()}
    wanted = brute_segments(rows)
    assert ("product_type,channel,state", "b", None, "ny", None) in wanted
    assert found.keys() == wanted.keys()
    assert all(abs(a - b) < 1e-9 for k in found for a, b in zip(found[k], wanted[k]))
    assert weakest_segments(df.where(F.lit(False)), MonitorConfig()).count() == 0
