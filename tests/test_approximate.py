"""Approximate queries against exact brute-force answers."""

import math
from collections import defaultdict

from compare import data_dir
from scorewatch import jobs


def test_approximate_auc_is_within_stated_error(spark):
    root = data_dir("odd")
    exact = jobs.overall_auc(spark, root).first()
    approx = jobs.overall_auc_approx(spark, root).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc_roc - exact.auc_roc) <= 0.005
    assert abs(approx.auc_pr - exact.auc_pr) <= 0.005


def test_weekly_quantiles_are_within_rank_error(spark):
    root = data_dir("sf0.01")
    scores = defaultdict(list)
    for r in jobs.scored_table(spark, root).select("created_week", "score_5").collect():
        scores[r.created_week].append(r.score_5)
    for row in jobs.weekly_score_quantiles(spark, root).collect():
        values = sorted(scores[row.created_week])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(lo <= k <= hi for k in ranks), (row.created_week, q, got)
