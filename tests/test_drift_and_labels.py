"""Score drift and label delays on small tables whose results can be worked out by hand."""

import datetime as dt
import math

from scorewatch.config import MonitorConfig
from scorewatch.plans.drift import score_psi
from scorewatch.plans.labels import label_maturity_curve

LAUNCH = dt.datetime(2018, 9, 17)
CONFIG = MonitorConfig(as_of=dt.date(2020, 7, 1))


def scored(spark, weeks):
    rows = [(LAUNCH + dt.timedelta(weeks=w), (LAUNCH + dt.timedelta(weeks=w)).date(), s) for w, scores in weeks.items() for s in scores]
    return spark.createDataFrame(rows, "created_date timestamp_ntz, created_week date, score_5 double")


def test_psi_compares_tenths_of_the_launch_scores(spark):
    tenths = [i / 10 for i in range(1, 11)]
    found = score_psi(scored(spark, {0: tenths, 20: tenths * 2, 21: [0.05, 7.0]}), CONFIG).collect()
    assert [r.rows for r in found] == [10, 20, 2]
    assert found[0].psi == found[1].psi == 0
    # The last week fills the first and the last bin by half each and leaves eight bins empty.
    expected = 2 * (0.5 - 0.1) * math.log(5) + 8 * (0.0001 - 0.1) * math.log(0.001)
    assert math.isclose(found[2].psi, expected)


def test_psi_without_launch_scores_is_null(spark):
    assert [tuple(r)[1:] for r in score_psi(scored(spark, {30: [0.1, 0.2]}), CONFIG).collect()] == [(2, None)]


def test_labels_count_from_the_day_they_are_recorded(spark):
    hours = {1: -5, 2: 24, 3: 25, 4: 96}  # label delay of each loan; customer and loan share an id
    loans = spark.createDataFrame([(i, i, LAUNCH, 1) for i in hours], "loan_id long, customer_id long, created_date timestamp_ntz, suspected_fraud int")
    reasons = [(i, i, LAUNCH + dt.timedelta(hours=h), None) for i, h in hours.items()]
    reasons.append((9, 1, LAUNCH + dt.timedelta(days=50), 1))  # a later reason changes nothing
    sources = {
        "loans": loans,
        "customer_fraud_reasons": spark.createDataFrame(
            reasons, "id long, customer_id long, created_at timestamp_ntz, customer_fraud_reason_type_id long"
        ),
    }
    found = [tuple(r) for r in label_maturity_curve(loans, sources, CONFIG).collect()]
    assert found == [(0, 1, 0.25), (1, 2, 0.5), (2, 3, 0.75), (3, 3, 0.75), (4, 4, 1.0)]
    assert label_maturity_curve(loans.limit(0), sources, CONFIG).count() == 0
