"""Reference SQL (DuckDB dialect) stating what each monitoring query returns.

The statements read views named after the source tables and are written the textbook way,
independently of the Spark plans: the latest decision is a loan-by-decision join ranked with
``row_number``, and the AUCs are a single running sum per group.  Tests compare the Spark jobs
with them on small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

LAUNCH = "TIMESTAMP '2018-09-15 00:00:00'"
AS_OF = "DATE '2020-07-01'"
NUMERIC_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
NAN_TEXT = r"\s*[nN][aA][nN]\s*"
TEN = (
    "precision", "recall", "f1score", "auc_pr", "auc_roc", "fraud_rate", "avg_score",
    "false_positive_rate", "fraudmissed_dollar", "fraudmissed_dollar_rate",
)


def _score(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{NUMERIC_TEXT}') THEN TRY_CAST(trim({text}) AS DOUBLE) "
        f"WHEN regexp_full_match({text}, '{NAN_TEXT}') THEN 'NaN'::DOUBLE END"
    )


def _key_text(col: str, key: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.\"{key}\".score') END"


def base_ctes(event: str = "created_date", shifted: bool = False, week: str = "created_week") -> str:
    """CTEs loans_l, dec, cand, chosen, flags, base and scored."""
    dtime = (
        "(d.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago'" if shifted else "d.created_at"
    )
    return f"""
loans_l AS (
  SELECT DISTINCT id AS loan_id, customer_application_id, customer_id, {event} AS t,
         status, state, payment_method, loan_amount, amount_cents
  FROM loans WHERE {event} > {LAUNCH}),
dec AS (SELECT DISTINCT id, customer_application_id, created_at, model_scores FROM fraud_decisions),
cand AS (
  SELECT l.loan_id, d.id AS decision_id, {dtime} AS decision_time, d.model_scores,
         row_number() OVER (PARTITION BY l.loan_id ORDER BY {dtime} DESC, d.id DESC) AS rn
  FROM loans_l l JOIN dec d
    ON d.customer_application_id = l.customer_application_id AND {dtime} >= l.t),
chosen AS (
  SELECT loan_id, decision_id, decision_time,
         {_score(_key_text('model_scores', 'risk/en-US/2.0.0'))} AS score_old,
         {_score(_key_text('model_scores', 'risk/en-US/2.0.0/alt'))} AS score_new
  FROM cand WHERE rn = 1),
flags AS (
  SELECT c.id AS customer_id,
         CASE WHEN coalesce(r.n, 0) > 0 THEN 1 ELSE 0 END AS suspected_fraud,
         CASE WHEN c.high_confidence_fraud_indicator OR coalesce(g.n, 0) > 0 THEN 1 ELSE 0 END
           AS high_confidence_fraud_indicator,
         coalesce(r.n, 0)::BIGINT AS reason_count, coalesce(g.n, 0)::BIGINT AS confirmed_logs
  FROM customers c
  LEFT JOIN (SELECT customer_id, count(*) AS n FROM customer_fraud_reasons GROUP BY 1) r
    ON r.customer_id = c.id
  LEFT JOIN (SELECT customer_id, count(*) AS n FROM confirmed_fraud_logs GROUP BY 1) g
    ON g.customer_id = c.id),
base AS (
  SELECT l.loan_id, l.t AS {event}, date_trunc('week', l.t)::DATE AS {week}, l.status,
         CASE WHEN l.status IN ('current', 'late', 'paid_off', 'charged_off') THEN 1 ELSE 0 END AS issued,
         f.high_confidence_fraud_indicator, f.suspected_fraud,
         ch.score_old AS score_5_old, ch.score_new AS score_5_new,
         coalesce(ch.score_old, ch.score_new) AS score_5,
         l.state, l.payment_method, l.loan_amount, a.product_type,
         l.customer_application_id, l.customer_id, l.amount_cents, f.confirmed_logs,
         ch.decision_id
  FROM loans_l l
  JOIN customer_applications a ON a.id = l.customer_application_id
  JOIN flags f ON f.customer_id = l.customer_id
  LEFT JOIN chosen ch ON ch.loan_id = l.loan_id),
scored AS (
  SELECT *, CASE WHEN score_5 > 0.05 THEN 1 ELSE 0 END AS prediction
  FROM base WHERE score_5 IS NOT NULL AND NOT isnan(score_5))"""


BASE_COLUMNS = (
    "loan_id, created_date, created_week, status, issued, high_confidence_fraud_indicator, "
    "suspected_fraud, score_5_old, score_5_new, score_5, state, payment_method, loan_amount, product_type"
)


def _metric_exprs(metrics: Sequence[str]) -> str:
    n = "(tp + fp + fn + tn)"
    e = {
        "tp": "tp", "fp": "fp", "fn": "fn", "tn": "tn", "n": n, "rows": n,
        "positives": "(tp + fn)", "negatives": "(fp + tn)",
        "precision": "coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0.0)",
        "recall": "coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0.0)",
        "f1score": "coalesce(2 * tp::DOUBLE / NULLIF(2 * tp + fp + fn, 0), 0.0)",
        "false_positive_rate": "fp::DOUBLE / NULLIF(fp + tn, 0)",
        "fraud_rate": f"(tp + fn)::DOUBLE / NULLIF({n}, 0)",
        "fraudmissed_rate": f"fn::DOUBLE / NULLIF({n}, 0)",
        "avg_score": f"sum_s::DOUBLE / NULLIF({n}, 0)",
        "fraudmissed_dollar": f"CASE WHEN {n} > 0 THEN coalesce(a_missed, 0)::DOUBLE END",
        "fraudmissed_dollar_rate": "(coalesce(a_missed, 0) * 100)::DOUBLE / NULLIF(a_pos, 0)::DOUBLE",
        "fraudrate_dollar": "coalesce(a_pos, 0)::DOUBLE / NULLIF(a_all, 0)::DOUBLE",
        "auc_roc": "CASE WHEN (tp + fn) > 0 AND (fp + tn) > 0 THEN roc_num / (2.0 * (tp + fn) * (fp + tn)) END",
        "auc_pr": "CASE WHEN (tp + fn) > 0 THEN pr_num / (tp + fn) END",
    }
    counts = {"tp", "fp", "fn", "tn", "n", "rows", "positives", "negatives"}
    out = []
    for m in metrics:
        expr = e[m] if m in counts else f"CASE WHEN {n} > 0 THEN {e[m]} END"
        out.append(f"{expr}::{'BIGINT' if m in counts else 'DOUBLE'} AS {m}")
    return ", ".join(out)


def metrics_sql(
    src: str,
    keys: Sequence[str],
    metrics: Sequence[str],
    y: str = "suspected_fraud",
    a: str = "loan_amount",
    w: str = "1",
    order: bool = True,
) -> str:
    """A SELECT of metrics per group of ``keys`` over relation ``src`` (a CTE name)."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    part = f"PARTITION BY {k} " if keys else ""
    join = " AND ".join(f"m.{x} IS NOT DISTINCT FROM r.{x}" for x in keys) or "TRUE"
    group = f"GROUP BY {k}" if keys else ""
    return f"""
m AS (
  SELECT {kc}
    sum(CASE WHEN {y} = 1 AND prediction = 1 THEN {w} ELSE 0 END)::BIGINT AS tp,
    sum(CASE WHEN {y} <> 1 AND prediction = 1 THEN {w} ELSE 0 END)::BIGINT AS fp,
    sum(CASE WHEN {y} = 1 AND prediction <> 1 THEN {w} ELSE 0 END)::BIGINT AS fn,
    sum(CASE WHEN {y} <> 1 AND prediction <> 1 THEN {w} ELSE 0 END)::BIGINT AS tn,
    sum(score_5::DECIMAL(38,18) * {w}) AS sum_s,
    sum(CASE WHEN {y} = 1 AND prediction <> 1 THEN {a} * {w} END) AS a_missed,
    sum(CASE WHEN {y} = 1 THEN {a} * {w} END) AS a_pos,
    sum({a} * {w}) AS a_all
  FROM {src} {group}),
cells AS (
  SELECT {kc} score_5 AS s,
    sum(CASE WHEN {y} = 1 THEN {w} ELSE 0 END) AS pos,
    sum(CASE WHEN {y} = 1 THEN 0 ELSE {w} END) AS neg
  FROM {src} GROUP BY {kc} score_5),
cum AS (
  SELECT *,
    sum(pos) OVER ({part}ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tpc,
    sum(neg) OVER ({part}ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fpc
  FROM cells),
r AS (
  SELECT {kc} sum(neg * (2 * tpc - pos))::DOUBLE AS roc_num,
    sum(CASE WHEN pos > 0 THEN pos * tpc::DOUBLE / (tpc + fpc) ELSE 0 END) AS pr_num
  FROM cum {group})
SELECT {', '.join('m.' + x for x in keys) + (', ' if keys else '')}{_metric_exprs(metrics)}
FROM m LEFT JOIN r ON {join}
{('ORDER BY ' + k) if (keys and order) else ''}"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts if p.strip()) + "\n"


def _metrics_query(src_cte: str, keys, metrics, ctes: str | None = None, **kw) -> str:
    text = metrics_sql("src", keys, metrics, **kw)
    return _with(ctes or base_ctes(), f"src AS ({src_cte})") .rstrip("\n") + "," + text


BASE_TABLE_SQL = _with(base_ctes()) + f"SELECT {BASE_COLUMNS} FROM base"

BASE_TABLE_LOG_DUPLICATES_SQL = _with(base_ctes()) + f"""SELECT {BASE_COLUMNS}
FROM (SELECT *, unnest(range(greatest(confirmed_logs, 1))) AS copy FROM base)"""

SCORED_TABLE_SQL = _with(base_ctes()) + f"SELECT {BASE_COLUMNS}, prediction FROM scored"

WEEKLY_METRICS_SQL = _metrics_query("SELECT * FROM scored", ["created_week"], TEN)
MONTHLY_METRICS_SQL = _metrics_query(
    "SELECT *, date_trunc('month', created_date)::DATE AS created_month FROM scored", ["created_month"], TEN
)
DAILY_METRICS_SQL = _metrics_query(
    "SELECT *, created_date::DATE AS created_day FROM scored", ["created_day"], TEN
)
CONFUSION_COUNTS_SQL = _metrics_query("SELECT * FROM scored", [], ["tp", "fp", "fn", "tn", "n"])
WEEKLY_PRECISION_RECALL_SQL = _metrics_query("SELECT * FROM scored", ["created_week"], ["precision", "recall"])
WEEKLY_RATES_SQL = _metrics_query(
    "SELECT * FROM scored",
    ["created_week"],
    ["tp", "fp", "fn", "tn", "n", "precision", "recall", "f1score", "false_positive_rate",
     "fraud_rate", "avg_score", "fraudmissed_rate"],
)
WEEKLY_DOLLAR_METRICS_SQL = _metrics_query(
    "SELECT * FROM scored", ["created_week"],
    ["fraudmissed_dollar", "fraudmissed_dollar_rate", "fraudrate_dollar"],
)
WEEKLY_AUC_SQL = _metrics_query(
    "SELECT * FROM scored", ["created_week"], ["auc_roc", "auc_pr", "positives", "negatives"]
)
OVERALL_AUC_SQL = _metrics_query("SELECT * FROM scored", [], ["auc_roc", "auc_pr", "positives", "negatives"])
OVERALL_METRICS_SQL = _metrics_query(
    "SELECT * FROM scored", [],
    ["tp", "fp", "fn", "tn", "precision", "recall", "f1score", "false_positive_rate", "fraud_rate",
     "avg_score", "fraudmissed_rate", "fraudmissed_dollar", "fraudmissed_dollar_rate",
     "fraudrate_dollar", "auc_pr", "auc_roc"],
)
HIGH_CONFIDENCE_LABEL_METRICS_SQL = _metrics_query(
    "SELECT * FROM scored", ["created_week"], TEN, y="high_confidence_fraud_indicator"
)
WEEKLY_METRICS_LOG_DUPLICATES_SQL = _metrics_query(
    "SELECT *, greatest(confirmed_logs, 1) AS copies FROM scored", ["created_week"], TEN, w="copies"
)
WEEKLY_METRICS_CENTS_AMOUNT_SQL = _metrics_query(
    "SELECT *, CAST(trunc(amount_cents / 100) AS BIGINT) AS dollars FROM scored",
    ["created_week"], TEN, a="dollars",
)
WEEKLY_METRICS_TZ_SQL = _metrics_query(
    "SELECT * FROM scored", ["created_week"], TEN, ctes=base_ctes(shifted=True)
)
PROCESSING_TIME_WEEKLY_METRICS_SQL = _metrics_query(
    "SELECT * FROM scored", ["processing_week"], TEN,
    ctes=base_ctes(event="loan_processing_start_time", week="processing_week"),
)
MATURE_LOANS_SQL = f"""
SELECT l.loan_id, l.created_date, i.first_installment_date
FROM (SELECT DISTINCT id AS loan_id, created_date FROM loans) l
JOIN (SELECT loan_id, min(installment_date) AS first_installment_date FROM installments
      WHERE installment_number = 1 GROUP BY 1) i ON i.loan_id = l.loan_id
WHERE i.first_installment_date <= {AS_OF} - INTERVAL 64 DAY"""
MATURE_WEEKLY_METRICS_SQL = _metrics_query(
    f"SELECT * FROM scored WHERE loan_id IN (SELECT loan_id FROM ({MATURE_LOANS_SQL}))",
    ["created_week"], TEN,
)
SEGMENT_METRICS_SQL = _metrics_query(
    " UNION ALL ".join(
        f"SELECT *, '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment FROM scored"
        for d in ("product_type", "state", "payment_method", "status", "issued")
    ),
    ["dimension", "segment"], ["rows", *TEN], order=False,
)
WEEKLY_SEGMENT_METRICS_SQL = _metrics_query(
    "SELECT * FROM scored", ["created_week", "product_type"], ["rows", *TEN]
)
RISK_TIERS_SQL = """
SELECT a.id AS customer_application_id, v.id AS verification_id, v.risk_summary_identity_high,
       v.risk_summary_identity_medium, v.risk_summary_identity_low
FROM customer_applications a
LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY customer_application_id ORDER BY created_at DESC, id DESC) AS k
  FROM verification_decisions WHERE row_num_recent = 1) v
  ON v.customer_application_id = a.id AND v.k = 1"""
RISK_TIER_METRICS_SQL = _metrics_query(
    f"""SELECT s.*, CASE WHEN t.risk_summary_identity_high = 1 THEN 'high'
            WHEN t.risk_summary_identity_medium = 1 THEN 'medium'
            WHEN t.risk_summary_identity_low = 1 THEN 'low' ELSE 'unknown' END AS tier
        FROM scored s LEFT JOIN ({RISK_TIERS_SQL}) t ON t.customer_application_id = s.customer_application_id""",
    ["tier"], ["rows", *TEN], order=False,
)


def _periods_sql(periods: Sequence[tuple[str, str, str | None, bool]], metrics, as_of: str = AS_OF,
                 columns: Sequence[str] = ("last30", "overall", "prev30")) -> str:
    """``periods``: (name, start date SQL, end date SQL or None, include start)."""
    seen = "(SELECT min(created_date)::DATE FROM scored)"
    arms = []
    for name, start, end, inc in periods:
        start = start.format(D=as_of, m=seen)
        lo = f"created_date {'>=' if inc else '>'} CAST({start} AS TIMESTAMP)"
        hi = f" AND created_date < CAST({end.format(D=as_of, m=seen)} AS TIMESTAMP)" if end else ""
        arms.append(f"SELECT *, '{name}' AS period FROM scored WHERE {lo}{hi}")
    per = metrics_sql("src", ["period"], metrics, order=False)
    rows = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, {i} AS o, " + ", ".join(
            f"(SELECT {m} FROM per WHERE period = '{c}') AS {c}_values" for c in columns
        )
        for i, m in enumerate(metrics)
    )
    return (
        _with(base_ctes(), f"src AS ({' UNION ALL '.join(arms)})").rstrip("\n")
        + f", per AS (WITH {per})\nSELECT metric, "
        + ", ".join(f"{c}_values" for c in columns)
        + f" FROM ({rows}) ORDER BY o"
    )


DEFAULT_PERIODS_SQL = [
    ("last30", "{D} - INTERVAL 30 DAY", "{D}", True),
    ("overall", "{m} + INTERVAL 30 DAY", None, True),
    ("prev30", "{D} - INTERVAL 60 DAY", "{D} - INTERVAL 30 DAY", True),
]
PERIOD_COMPARISON_SQL = _periods_sql(DEFAULT_PERIODS_SQL, TEN)
PERIOD_COMPARISON_EXCLUSIVE_SQL = _periods_sql([(n, s, e, False) for n, s, e, _ in DEFAULT_PERIODS_SQL], TEN)
PERIOD_COMPARISON_MODULE_SQL = _periods_sql(
    [
        ("last30", "{D} - INTERVAL 30 DAY", "{D}", False),
        ("overall", "{m}", "{m} + INTERVAL 30 DAY", False),
        ("prev30", "{D} - INTERVAL 60 DAY", "{D} - INTERVAL 30 DAY", False),
    ],
    (*TEN, "fraudrate_dollar"),
)
PERIOD_COMPARISON_TRIAL_SQL = _periods_sql(
    [
        ("last30", "{D} - INTERVAL 30 DAY", "{D}", True),
        ("overall", "{m} + INTERVAL 30 DAY", "{m} + INTERVAL 60 DAY", True),
        ("prev30", "{D} - INTERVAL 60 DAY", "{D} - INTERVAL 30 DAY", True),
    ],
    (*TEN, "fraudrate_dollar"),
)
LAGGED_COMPARISON_SQL = _periods_sql(
    [
        ("last30", "{D} - INTERVAL 30 DAY", "{D}", True),
        ("prev30", "{D} - INTERVAL 60 DAY", "{D} - INTERVAL 30 DAY", True),
    ],
    TEN, as_of="DATE '2020-05-02'", columns=("last30", "prev30"),
)


def _baseline_sql(where: str, metrics) -> str:
    b = metrics_sql("src", [], metrics, order=False)
    seen = "(SELECT min(created_date)::DATE FROM scored)"
    return (
        _with(base_ctes(), f"src AS (SELECT * FROM scored WHERE {where.format(m=seen)})").rstrip("\n")
        + f", bl AS (WITH {b})\nSELECT w.created_week, "
        + ", ".join(f"bl.{m} AS {m}_baseline" for m in metrics)
        + " FROM (SELECT DISTINCT created_week FROM scored) w, bl ORDER BY w.created_week"
    )


BASELINE_SERIES_SQL = _baseline_sql(
    "created_date >= TIMESTAMP '2018-09-15' AND created_date < TIMESTAMP '2018-11-14'", TEN
)
BASELINE_SERIES_MODULE_SQL = _baseline_sql(
    "created_date > TIMESTAMP '2018-09-15' AND created_date < TIMESTAMP '2018-10-15'",
    (*TEN, "fraudrate_dollar"),
)
BASELINE_SERIES_TRIAL_SQL = _baseline_sql(
    "created_date >= TIMESTAMP '2018-09-15' AND created_date < CAST({m} + INTERVAL 60 DAY AS TIMESTAMP)",
    (*TEN, "fraudrate_dollar"),
)

SINGLE_CLASS_WEEKS_SQL = _with(base_ctes()) + """
SELECT created_week, min(suspected_fraud)::INTEGER AS only_label, count(*)::BIGINT AS rows
FROM scored GROUP BY created_week HAVING min(suspected_fraud) = max(suspected_fraud)
ORDER BY created_week"""

TIME_RANGE_SQL = _with(base_ctes()) + """
SELECT min(created_date) AS first_created, max(created_date) AS last_created,
       min(created_date)::DATE AS first_seen, count(DISTINCT created_week)::BIGINT AS weeks
FROM scored"""

JSON_SCORES_SQL = f"""
WITH d AS (SELECT DISTINCT id, customer_application_id, created_at, model_scores FROM fraud_decisions),
s AS (
  SELECT id AS decision_id, customer_application_id, created_at AS decision_time,
    {_score(_key_text('model_scores', 'risk/en-US/1.0.0'))} AS score_retired,
    {_score(_key_text('model_scores', 'risk/en-US/2.0.0'))} AS score_old,
    {_score(_key_text('model_scores', 'risk/en-US/2.0.0/alt'))} AS score_new
  FROM d)
SELECT *, coalesce(score_old, score_new) AS score FROM s"""


def _latest_decision_sql(shifted: bool) -> str:
    return _with(base_ctes(shifted=shifted)) + """
SELECT l.loan_id, c.decision_id, c.decision_time, c.score_old, c.score_new,
       coalesce(c.score_old, c.score_new) AS score
FROM (SELECT DISTINCT loan_id FROM loans_l) l LEFT JOIN chosen c ON c.loan_id = l.loan_id"""


LATEST_DECISION_SQL = _latest_decision_sql(False)
LATEST_DECISION_TZ_SQL = _latest_decision_sql(True)

EXISTENCE_FLAGS_SQL = _with(base_ctes()) + """
SELECT customer_id, suspected_fraud, high_confidence_fraud_indicator, reason_count, confirmed_logs FROM flags"""

CENTS_TO_DOLLARS_SQL = """
SELECT id AS loan_id, amount_cents, CAST(trunc(amount_cents / 100) AS BIGINT) AS dollars_truncated,
       CAST(amount_cents AS DECIMAL(20,0)) / 100 AS dollars_exact,
       (CAST(amount_cents AS DECIMAL(20,0)) / 100) = loan_amount AS matches_loan_amount
FROM (SELECT DISTINCT id, amount_cents, loan_amount FROM loans)"""

REASON_LOOKUP_SQL = """
SELECT r.id AS reason_id, r.customer_id, r.customer_fraud_reason_type_id, t.name AS reason_name,
       t.is_third_party
FROM customer_fraud_reasons r LEFT JOIN fraud_reason_types t ON t.id = r.customer_fraud_reason_type_id"""

DROPPED_LOANS_SQL = f"""
SELECT loan_id, reason FROM (
  SELECT l.id AS loan_id,
    CASE WHEN NOT (l.created_date > {LAUNCH}) THEN 'before_launch'
         WHEN a.id IS NULL THEN 'missing_application'
         WHEN c.id IS NULL THEN 'missing_customer' END AS reason
  FROM (SELECT DISTINCT id, customer_application_id, customer_id, created_date FROM loans) l
  LEFT JOIN customer_applications a ON a.id = l.customer_application_id
  LEFT JOIN customers c ON c.id = l.customer_id)
WHERE reason IS NOT NULL"""

SCORE_FALLBACK_USAGE_SQL = _with(base_ctes()) + """
SELECT created_week, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE score_5_old IS NOT NULL)::BIGINT AS from_old,
       count(*) FILTER (WHERE score_5_old IS NULL)::BIGINT AS from_new,
       count(*) FILTER (WHERE score_5_old IS NOT NULL AND score_5_new IS NOT NULL)::BIGINT AS both_present
FROM scored GROUP BY created_week ORDER BY created_week"""

WEEKLY_SCORE_COVERAGE_SQL = _with(base_ctes()) + """
SELECT created_week, count(*)::BIGINT AS loans,
  count(*) FILTER (WHERE score_5 IS NOT NULL AND NOT isnan(score_5))::BIGINT AS scored,
  count(*) FILTER (WHERE decision_id IS NULL)::BIGINT AS no_decision,
  count(*) FILTER (WHERE decision_id IS NOT NULL AND (score_5 IS NULL OR isnan(score_5)))::BIGINT AS unusable_score,
  (count(*) FILTER (WHERE score_5 IS NOT NULL AND NOT isnan(score_5)))::DOUBLE / count(*) AS coverage
FROM base GROUP BY created_week ORDER BY created_week"""

UNSCORED_LOAN_REASONS_SQL = _with(base_ctes()) + """
SELECT b.loan_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM fraud_decisions d WHERE d.customer_application_id = b.customer_application_id)
         THEN 'no_decisions'
       WHEN b.decision_id IS NULL THEN 'only_earlier_decisions'
       ELSE 'latest_decision_unscored' END AS reason
FROM base b WHERE b.score_5 IS NULL OR isnan(b.score_5)"""

FRAUD_REASON_TYPE_COUNTS_SQL = _with(base_ctes()) + f"""
, pairs AS (
  SELECT DISTINCT r.reason_name, r.customer_id FROM ({REASON_LOOKUP_SQL}) r
  WHERE r.customer_id IN (SELECT id FROM customers)),
pc AS (
  SELECT customer_id, count(*) AS loans,
    count(*) FILTER (WHERE score_5 IS NOT NULL AND NOT isnan(score_5)) AS scored_loans,
    count(*) FILTER (WHERE score_5 IS NOT NULL AND NOT isnan(score_5) AND score_5 > 0.05) AS flagged_loans
  FROM base GROUP BY customer_id)
SELECT p.reason_name, count(*)::BIGINT AS customers, coalesce(sum(pc.loans), 0)::BIGINT AS loans,
  coalesce(sum(pc.scored_loans), 0)::BIGINT AS scored_loans,
  coalesce(sum(pc.flagged_loans), 0)::BIGINT AS flagged_loans
FROM pairs p LEFT JOIN pc ON pc.customer_id = p.customer_id GROUP BY p.reason_name""".replace(
    "\n, pairs", ",\npairs", 1
)

THRESHOLD_SWEEP_SQL = _with(base_ctes()) + """
, t AS (SELECT (k / 100.0)::DOUBLE AS threshold FROM range(1, 21) r(k)),
c AS (
  SELECT t.threshold,
    count(*) FILTER (WHERE s.suspected_fraud = 1 AND s.score_5 > t.threshold)::BIGINT AS tp,
    count(*) FILTER (WHERE s.suspected_fraud <> 1 AND s.score_5 > t.threshold)::BIGINT AS fp,
    count(*) FILTER (WHERE s.suspected_fraud = 1 AND NOT s.score_5 > t.threshold)::BIGINT AS fn,
    count(*) FILTER (WHERE s.suspected_fraud <> 1 AND NOT s.score_5 > t.threshold)::BIGINT AS tn
  FROM t, scored s GROUP BY t.threshold)
SELECT threshold, tp, fp, fn, tn,
  coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0.0) AS precision,
  coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * tp::DOUBLE / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1score
FROM c ORDER BY threshold""".replace("\n, t AS", ",\nt AS", 1)

_CURVE = _with(base_ctes()) + """
, cells AS (SELECT score_5 AS s, sum(suspected_fraud) AS pos, sum(1 - suspected_fraud) AS neg FROM scored GROUP BY 1),
cum AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
        sum(pos) OVER () AS p, sum(neg) OVER () AS n
        FROM cells WINDOW w AS (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
""".replace("\n, cells AS", ",\ncells AS", 1)
ROC_POINTS_SQL = _CURVE + """SELECT s AS threshold, fp::DOUBLE / n AS fpr, tp::DOUBLE / p AS tpr
FROM cum WHERE p > 0 AND n > 0 ORDER BY s DESC"""
PR_POINTS_SQL = _CURVE + """SELECT s AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / p AS recall
FROM cum WHERE p > 0 ORDER BY s DESC"""

PERIOD_ROW_COUNTS_SQL = _with(base_ctes()) + f"""
, b AS (
  SELECT 'last30' AS period, {AS_OF} - INTERVAL 30 DAY AS lo, {AS_OF} AS hi
  UNION ALL SELECT 'prev30', {AS_OF} - INTERVAL 60 DAY, {AS_OF} - INTERVAL 30 DAY
  UNION ALL SELECT 'overall', (SELECT min(created_date)::DATE FROM scored) + INTERVAL 30 DAY, NULL
  UNION ALL SELECT 'baseline', DATE '2018-09-15', DATE '2018-11-14')
SELECT b.period, b.lo::DATE AS period_start, b.hi::DATE AS period_end,
  (SELECT count(*) FROM scored s WHERE s.created_date >= b.lo AND (b.hi IS NULL OR s.created_date < b.hi))::BIGINT AS rows,
  (SELECT coalesce(sum(suspected_fraud), 0) FROM scored s
    WHERE s.created_date >= b.lo AND (b.hi IS NULL OR s.created_date < b.hi))::BIGINT AS positives
FROM b""".replace("\n, b AS", ",\nb AS", 1)

DECISION_SCORE_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT id, created_at, model_scores FROM fraud_decisions),
q AS (
  SELECT id, date_trunc('week', created_at)::DATE AS decision_week, model_scores AS t,
    json_valid(model_scores) AND regexp_matches(model_scores, '^[ \\t\\n\\r]*\\{{') AS ok,
    coalesce(
      {_score(_key_text('model_scores', 'risk/en-US/2.0.0'))},
      {_score(_key_text('model_scores', 'risk/en-US/2.0.0/alt'))}) AS s
  FROM d)
SELECT decision_week,
  CASE WHEN t IS NULL THEN 'null_text'
       WHEN NOT ok THEN 'invalid_json'
       WHEN json_extract(t, '$."risk/en-US/2.0.0"') IS NULL AND json_extract(t, '$."risk/en-US/2.0.0/alt"') IS NULL
         THEN 'no_current_key'
       WHEN isnan(s) THEN 'nan'
       WHEN s IS NOT NULL AND isfinite(s) THEN 'usable'
       ELSE 'not_numeric' END AS quality,
  count(*)::BIGINT AS decisions
FROM q GROUP BY ALL"""

LATEST_SCORE_STREAM_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY customer_application_id ORDER BY created_at DESC, id DESC) AS k
  FROM (SELECT DISTINCT id, customer_application_id, created_at, model_scores FROM fraud_decisions))
SELECT customer_application_id, id AS decision_id, created_at AS decision_time,
  coalesce({_score(_key_text('model_scores', 'risk/en-US/2.0.0'))},
           {_score(_key_text('model_scores', 'risk/en-US/2.0.0/alt'))}) AS score
FROM d WHERE k = 1"""

WEEKLY_SCORE_STREAM_SQL = f"""
WITH d AS (
  SELECT date_trunc('week', created_at)::DATE AS decision_week,
    coalesce({_score(_key_text('model_scores', 'risk/en-US/2.0.0'))},
             {_score(_key_text('model_scores', 'risk/en-US/2.0.0/alt'))}) AS s
  FROM (SELECT DISTINCT id, created_at, model_scores FROM fraud_decisions))
SELECT decision_week, count(*)::BIGINT AS decisions,
  count(*) FILTER (WHERE isfinite(s))::BIGINT AS scored,
  sum(CASE WHEN isfinite(s) THEN s::DECIMAL(38,18) END)::DOUBLE / NULLIF(count(*) FILTER (WHERE isfinite(s)), 0)
    AS avg_score
FROM d GROUP BY decision_week ORDER BY decision_week"""

DECISION_CLEANUP_SQL = """
SELECT id, customer_application_id, created_at, decision, model_scores,
  CASE WHEN model_scores IS NULL THEN NULL
       ELSE json_valid(model_scores) AND regexp_matches(model_scores, '^[ \\t\\n\\r]*\\{') END AS valid_json
FROM (SELECT DISTINCT id, customer_application_id, created_at, decision, model_scores FROM fraud_decisions)"""

REPORT_RUN_SQL = f"""
SELECT 'weekly' AS table_name, (SELECT count(*) FROM ({WEEKLY_METRICS_SQL}))::BIGINT AS rows
UNION ALL SELECT 'periods', 10
UNION ALL SELECT 'baseline', (SELECT count(*) FROM ({BASELINE_SERIES_SQL}))::BIGINT"""


def _display(v: str) -> str:
    text = f"CAST(CAST({v} AS DECIMAL(38,10)) AS VARCHAR)"
    stripped = f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    return f"CASE WHEN {v} IS NULL OR {v} = 0 THEN '' ELSE {stripped} END AS {v}"


WEEKLY_DISPLAY_SQL = (
    "SELECT strftime(created_week, '%Y-%m-%d') AS created_week, "
    + ", ".join(_display(m) for m in TEN)
    + f" FROM ({WEEKLY_METRICS_SQL})"
)


# Keys and references of the source tables, for the quality report.
QUALITY_TABLES = {
    "customers": "id", "customer_applications": "id", "loans": "id", "fraud_decisions": "id",
    "customer_fraud_reasons": "id", "confirmed_fraud_logs": "id", "verification_decisions": "id",
    "installments": "loan_id, installment_number", "fraud_reason_types": "id",
}
QUALITY_REFERENCES = (
    ("loans", "customer_application_id", "customer_applications", "id"),
    ("loans", "customer_id", "customers", "id"),
    ("customer_applications", "customer_id", "customers", "id"),
    ("fraud_decisions", "customer_application_id", "customer_applications", "id"),
    ("verification_decisions", "customer_application_id", "customer_applications", "id"),
    ("customer_fraud_reasons", "customer_id", "customers", "id"),
    ("customer_fraud_reasons", "customer_fraud_reason_type_id", "fraud_reason_types", "id"),
    ("confirmed_fraud_logs", "customer_id", "customers", "id"),
    ("installments", "loan_id", "loans", "id"),
)
SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{t}' AS table_name, 'rows' AS check_name, (SELECT count(*) FROM {t})::BIGINT AS failures
        UNION ALL SELECT '{t}', 'repeated_rows',
          ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT
        UNION ALL SELECT '{t}', 'conflicting_keys', (SELECT count(*) FROM (
          SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1))::BIGINT"""
        for t, k in QUALITY_TABLES.items()
    ]
    + [
        f"""SELECT '{t}', '{t}.{c}', (SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {g} y WHERE y.{gc} = x.{c}))::BIGINT"""
        for t, c, g, gc in QUALITY_REFERENCES
    ]
)

SCORE_KEY_USAGE_SQL = f"""
WITH d AS (
  SELECT DISTINCT id, created_at, model_scores FROM fraud_decisions
  WHERE json_valid(model_scores) AND regexp_matches(model_scores, '^[ \\t\\n\\r]*\\{{')),
k AS (SELECT id, created_at, model_scores, unnest(json_keys(model_scores)) AS model_key FROM d),
v AS (SELECT id, created_at, model_key, json_extract(model_scores, '$."' || model_key || '"') AS val FROM k)
SELECT date_trunc('week', created_at)::DATE AS decision_week, model_key, count(*)::BIGINT AS decisions,
  count(*) FILTER (WHERE isfinite({_score("json_extract_string(val, '$.score')")}))::BIGINT AS numeric_scores
FROM v WHERE json_type(val) = 'OBJECT' AND json_extract(val, '$.score') IS NOT NULL
GROUP BY ALL"""

_BASELINE_ROW = metrics_sql("bsrc", [], TEN, order=False)
_BASELINE_CTES = (
    "bsrc AS (SELECT * FROM scored WHERE created_date >= TIMESTAMP '2018-09-15' "
    f"AND created_date < TIMESTAMP '2018-11-14'), bl AS (WITH {_BASELINE_ROW}), "
    "bl_long AS (SELECT metric, value AS baseline_value FROM (SELECT * FROM bl) "
    "UNPIVOT INCLUDE NULLS (value FOR metric IN (" + ", ".join(TEN) + ")))"
)

METRIC_DRIFT_SQL = (
    _with(base_ctes(), _BASELINE_CTES)
    + f"""SELECT pc.metric, b.baseline_value, pc.last30_values AS current_value,
  abs(pc.last30_values - b.baseline_value) AS abs_drift
FROM ({PERIOD_COMPARISON_SQL}) pc JOIN bl_long b ON b.metric = pc.metric"""
)

WEEKLY_VS_BASELINE_SQL = (
    _with(base_ctes(), _BASELINE_CTES)
    + f"""SELECT w.created_week, w.metric, w.value, b.baseline_value, w.value - b.baseline_value AS difference
FROM (SELECT * FROM ({WEEKLY_METRICS_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(TEN)}))) w
JOIN bl_long b ON b.metric = w.metric"""
)

_FIRST_REASON = """
first_reason AS (
  SELECT r.customer_id, r.created_at AS first_reason_time, t.name AS first_reason
  FROM customer_fraud_reasons r LEFT JOIN fraud_reason_types t ON t.id = r.customer_fraud_reason_type_id
  QUALIFY row_number() OVER (PARTITION BY r.customer_id ORDER BY r.created_at, r.id) = 1),
fraud AS (
  SELECT s.*, l.customer_application_id AS application, f.first_reason, f.first_reason_time
  FROM scored s JOIN loans_l l USING (loan_id) JOIN first_reason f ON f.customer_id = l.customer_id
  WHERE s.suspected_fraud = 1)"""

MISSED_FRAUD_CASES_SQL = (
    _with(base_ctes(), _FIRST_REASON)
    + f"""SELECT f.loan_id, f.created_date, f.loan_amount, f.score_5, f.first_reason, f.first_reason_time,
  (SELECT max(j.score) FROM ({JSON_SCORES_SQL}) j
   WHERE j.customer_application_id = f.application AND NOT isnan(j.score)) AS highest_score
FROM fraud f WHERE f.prediction = 0"""
)

LABEL_MATURITY_CURVE_SQL = (
    _with(base_ctes(), _FIRST_REASON)
    + """SELECT n::INTEGER AS days, count(*) FILTER (delay <= n * 86400000000) AS recorded_loans,
  count(*) FILTER (delay <= n * 86400000000) / count(*) AS share
FROM (SELECT date_diff('microsecond', created_date, first_reason_time) AS delay FROM fraud),
  range(0, (SELECT greatest(0, ceil(max(date_diff('microsecond', created_date, first_reason_time)) / 86400000000))::BIGINT + 1
            FROM fraud)) days(n)
GROUP BY n"""
)

WEEKLY_SCORE_PSI_SQL = (
    _with(
        base_ctes(),
        """
launch AS (SELECT score_5 AS s FROM scored WHERE created_date < TIMESTAMP '2018-11-14'),
ranks AS (SELECT DISTINCT s, count(*) OVER (ORDER BY s) AS up_to, count(*) OVER () AS n FROM launch),
cuts AS (SELECT k, min(s) AS cut FROM ranks, range(1, 10) ks(k) WHERE 10 * up_to >= k * n GROUP BY k),
binned AS (
  SELECT created_week, created_date < TIMESTAMP '2018-11-14' AS early,
         (SELECT count(*) FROM cuts WHERE score_5 > cut) AS bin FROM scored),
weeks AS (SELECT created_week, count(*) AS n FROM binned GROUP BY ALL),
shares AS (
  SELECT w.created_week, w.n, coalesce(nullif(count(b.bin) / w.n, 0), 0.0001) AS w,
         (SELECT coalesce(nullif(count(*) FILTER (x.bin = i) / nullif(count(*), 0), 0), CASE WHEN count(*) > 0 THEN 0.0001 END)
          FROM binned x WHERE x.early) AS b
  FROM weeks w CROSS JOIN range(0, 10) bins(i)
  LEFT JOIN binned b ON b.created_week = w.created_week AND b.bin = i
  GROUP BY w.created_week, w.n, i)""",
    )
    + "SELECT created_week, n AS rows, sum((w - b) * ln(w / b)) AS psi FROM shares GROUP BY ALL"
)

_KEY_OF_VERSION = {"retired": "risk/en-US/1.0.0", "old": "risk/en-US/2.0.0", "new": "risk/en-US/2.0.0/alt"}

DECISION_OUTCOME_METRICS_SQL = "SELECT created_month, rows AS applications, * EXCLUDE (created_month, rows) FROM (" + _metrics_query(
    f"""SELECT date_trunc('month', a.created_at)::DATE AS created_month, f.suspected_fraud,
  CASE WHEN d.decision = 'approve' THEN 0 ELSE 1 END AS prediction, j.score AS score_5, 0 AS loan_amount
FROM customer_applications a JOIN flags f ON f.customer_id = a.customer_id
JOIN (SELECT * FROM fraud_decisions
      QUALIFY row_number() OVER (PARTITION BY customer_application_id ORDER BY created_at DESC, id DESC) = 1) d
  ON d.customer_application_id = a.id
JOIN ({JSON_SCORES_SQL}) j ON j.decision_id = d.id
WHERE a.created_at > {LAUNCH} AND j.score IS NOT NULL AND NOT isnan(j.score)""",
    ["created_month"],
    ["rows", "precision", "recall", "f1score", "auc_pr", "auc_roc", "fraud_rate", "avg_score", "false_positive_rate"],
) + ")"

_PAIRS = [("retired", "old"), ("retired", "new"), ("old", "new")]
MODEL_VERSION_COMPARISON_SQL = (
    "WITH found AS ("
    + _metrics_query(
        " UNION ALL ".join(
            f"SELECT '{a}' AS va, '{b}' AS vb, {side} AS side, b.suspected_fraud, j.score_{v} AS score_5, 0 AS loan_amount,"
            f" CASE WHEN (j.score_{a} > 0.05) <> (j.score_{b} > 0.05) THEN 1 ELSE 0 END AS prediction"
            f" FROM base b JOIN ({JSON_SCORES_SQL}) j ON j.decision_id = b.decision_id"
            f" WHERE NOT isnan(j.score_{a}) AND NOT isnan(j.score_{b})"
            for a, b in _PAIRS
            for side, v in enumerate((a, b))
        ),
        ["va", "vb", "side"], ["rows", "positives", "tp", "fp", "auc_roc", "auc_pr"], order=False,
    )
    + f""")
SELECT p.a AS version_a, p.b AS version_b, coalesce(x.rows, 0) AS loans, coalesce(x.positives, 0) AS positives,
  x.auc_roc AS auc_roc_a, y.auc_roc AS auc_roc_b, x.auc_pr AS auc_pr_a, y.auc_pr AS auc_pr_b,
  coalesce(x.tp + x.fp, 0) AS disagreements
FROM (VALUES {", ".join(map(str, _PAIRS))}) p(a, b)
LEFT JOIN found x ON x.va = p.a AND x.vb = p.b AND x.side = 0
LEFT JOIN found y ON y.va = p.a AND y.vb = p.b AND y.side = 1"""
)

CHANGE_DRIVERS_SQL = (
    _with(
        base_ctes(),
        f"""
recent AS (
  SELECT *, (created_date >= {AS_OF} - INTERVAL 30 DAY)::INTEGER AS late FROM scored
  WHERE created_date >= {AS_OF} - INTERVAL 60 DAY AND created_date < {AS_OF}),
entries AS ("""
        + " UNION ALL ".join(
            f"SELECT '{m}' AS metric, '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, late, ({x})::DOUBLE AS x FROM recent"
            for d in ("product_type", "state", "payment_method", "status", "issued")
            for m, x in (
                ("fraud_rate", "suspected_fraud"), ("avg_score", "score_5"),
                ("fraudmissed_rate", "suspected_fraud * (1 - prediction)"),
            )
        )
        + """),
whole AS (
  SELECT metric, dimension, count(*) FILTER (late = 0) AS n0, count(*) FILTER (late = 1) AS n1,
         avg(x) FILTER (late = 0) AS v0, avg(x) FILTER (late = 1) AS v1 FROM entries GROUP BY ALL),
parts AS (
  SELECT metric, dimension, segment, count(*) FILTER (late = 0) AS n0, count(*) FILTER (late = 1) AS n1,
         coalesce(avg(x) FILTER (late = 0), avg(x)) AS v0, coalesce(avg(x) FILTER (late = 1), avg(x)) AS v1
  FROM entries GROUP BY ALL)""",
    )
    + """SELECT p.metric, p.dimension, p.segment,
  (p.n0 / nullif(w.n0, 0) + p.n1 / nullif(w.n1, 0)) / 2 * (p.v1 - p.v0) AS within_change,
  (p.n1 / nullif(w.n1, 0) - p.n0 / nullif(w.n0, 0)) * ((p.v0 + p.v1) / 2 - (w.v0 + w.v1) / 2) AS mix_change
FROM parts p JOIN whole w USING (metric, dimension)"""
)

MISSED_FRAUD_WORDS_SQL = (
    _with(
        base_ctes(),
        """
cases AS (SELECT customer_id, bool_or(prediction = 0) AS missed FROM scored WHERE suspected_fraud = 1 GROUP BY 1),
notes AS (SELECT customer_id, detail AS t FROM customer_fraud_reasons UNION ALL SELECT customer_id, note FROM confirmed_fraud_logs),
words AS (SELECT DISTINCT customer_id, unnest(regexp_extract_all(lower(replace(t, 'İ', 'i̇')), '[\\p{L}\\p{M}\\p{Nd}]+')) AS word FROM notes),
counts AS (
  SELECT word, count(*) FILTER (missed) AS m, count(*) FILTER (NOT missed) AS c
  FROM words JOIN cases USING (customer_id) GROUP BY 1),
totals AS (SELECT count(*) FILTER (missed) AS m, count(*) FILTER (NOT missed) AS c FROM cases)""",
    )
    + """SELECT word, x.m AS missed_customers, x.c AS caught_customers,
  ln((x.m + 0.5) / (t.m - x.m + 0.5)) - ln((x.c + 0.5) / (t.c - x.c + 0.5)) AS log_odds
FROM counts x, totals t"""
)

# The isotonic fit at a score is the greatest, over all starts up to it, of the least mean from that
# start to any end from the score on.
SCORE_CALIBRATION_SQL = (
    _with(
        base_ctes(),
        f"""
points AS (
  SELECT score_5 AS score, count(*) AS loans, sum(suspected_fraud)::BIGINT AS positives FROM scored
  WHERE loan_id IN (SELECT loan_id FROM ({MATURE_LOANS_SQL})) GROUP BY 1),
sums AS (SELECT *, sum(loans) OVER (ORDER BY score) AS n, sum(positives) OVER (ORDER BY score) AS p FROM points),
means AS (
  SELECT a.score AS first, b.score AS last, (b.p - a.p + a.positives) / (b.n - a.n + a.loans) AS mean
  FROM sums a JOIN sums b ON b.score >= a.score),
least_means AS (
  SELECT last AS score, min(mean) OVER (PARTITION BY first ORDER BY last ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean
  FROM means)""",
    )
    + """SELECT p.score, p.loans, p.positives, max(m.mean)::DOUBLE AS fraud_probability
FROM points p JOIN least_means m USING (score) GROUP BY ALL"""
)

THRESHOLD_BACKTEST_SQL = (
    _with(
        base_ctes(),
        """
months AS (SELECT unnest(range(DATE '2018-12-01', DATE '2020-07-01', INTERVAL 1 MONTH))::DATE AS month),
first_reason AS (SELECT customer_id, min(created_at) AS since FROM customer_fraud_reasons GROUP BY 1),
seen AS (
  SELECT m.month, b.loan_id, b.customer_id, d.id
  FROM months m JOIN base b ON b.created_date < m.month - INTERVAL 60 DAY
  JOIN dec d ON d.customer_application_id = b.customer_application_id
    AND d.created_at >= b.created_date AND d.created_at < m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, b.loan_id ORDER BY d.created_at DESC, d.id DESC) = 1),"""
        + f"""
past AS (
  SELECT s.month, j.score, coalesce(r.since < s.month, FALSE)::INTEGER AS y
  FROM seen s JOIN ({JSON_SCORES_SQL}) j ON j.decision_id = s.id
  LEFT JOIN first_reason r ON r.customer_id = s.customer_id
  WHERE j.score IS NOT NULL AND NOT isnan(j.score)),"""
        + """
tried AS (
  SELECT month, k, sum(y) AS frauds,
         2 * sum(y) FILTER (score > k / 100) / (sum(y) + count(*) FILTER (score > k / 100)) AS f1
  FROM past, range(1, 100) ks(k) GROUP BY ALL),
best AS (
  SELECT month, k FROM tried WHERE frauds > 0
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY coalesce(f1, 0) DESC, k) = 1),
judged AS (
  SELECT m.month, coalesce(b.k, 5) / 100 AS threshold, s.suspected_fraud AS y, s.score_5 AS score
  FROM months m JOIN scored s ON date_trunc('month', s.created_date) = m.month LEFT JOIN best b ON b.month = m.month)""",
    )
    + """SELECT month, threshold, count(*) AS loans,
  coalesce(sum(y) FILTER (score > threshold) / nullif(count(*) FILTER (score > threshold), 0), 0) AS precision,
  coalesce(coalesce(sum(y) FILTER (score > threshold), 0) / nullif(sum(y), 0), 0) AS recall,
  coalesce(2 * sum(y) FILTER (score > threshold) / nullif(sum(y) + count(*) FILTER (score > threshold), 0), 0) AS f1score,
  coalesce(2 * sum(y) FILTER (score > 0.05) / nullif(sum(y) + count(*) FILTER (score > 0.05), 0), 0) AS f1score_fixed
FROM judged GROUP BY ALL ORDER BY month"""
)

EXPECTED_SQL = {
    "base_table": BASE_TABLE_SQL,
    "base_table_log_duplicates": BASE_TABLE_LOG_DUPLICATES_SQL,
    "scored_table": SCORED_TABLE_SQL,
    "weekly_metrics": WEEKLY_METRICS_SQL,
    "monthly_metrics": MONTHLY_METRICS_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "weekly_precision_recall": WEEKLY_PRECISION_RECALL_SQL,
    "weekly_rates": WEEKLY_RATES_SQL,
    "weekly_dollar_metrics": WEEKLY_DOLLAR_METRICS_SQL,
    "weekly_auc": WEEKLY_AUC_SQL,
    "overall_auc": OVERALL_AUC_SQL,
    "overall_metrics": OVERALL_METRICS_SQL,
    "high_confidence_label_metrics": HIGH_CONFIDENCE_LABEL_METRICS_SQL,
    "weekly_metrics_log_duplicates": WEEKLY_METRICS_LOG_DUPLICATES_SQL,
    "weekly_metrics_cents_amount": WEEKLY_METRICS_CENTS_AMOUNT_SQL,
    "weekly_metrics_tz": WEEKLY_METRICS_TZ_SQL,
    "processing_time_weekly_metrics": PROCESSING_TIME_WEEKLY_METRICS_SQL,
    "mature_loans": MATURE_LOANS_SQL,
    "mature_weekly_metrics": MATURE_WEEKLY_METRICS_SQL,
    "segment_metrics": SEGMENT_METRICS_SQL,
    "weekly_segment_metrics": WEEKLY_SEGMENT_METRICS_SQL,
    "risk_tiers": RISK_TIERS_SQL,
    "risk_tier_metrics": RISK_TIER_METRICS_SQL,
    "period_comparison": PERIOD_COMPARISON_SQL,
    "period_comparison_exclusive": PERIOD_COMPARISON_EXCLUSIVE_SQL,
    "period_comparison_module": PERIOD_COMPARISON_MODULE_SQL,
    "period_comparison_trial": PERIOD_COMPARISON_TRIAL_SQL,
    "lagged_comparison": LAGGED_COMPARISON_SQL,
    "baseline_series": BASELINE_SERIES_SQL,
    "baseline_series_module": BASELINE_SERIES_MODULE_SQL,
    "baseline_series_trial": BASELINE_SERIES_TRIAL_SQL,
    "single_class_weeks": SINGLE_CLASS_WEEKS_SQL,
    "time_range": TIME_RANGE_SQL,
    "json_scores": JSON_SCORES_SQL,
    "latest_decision": LATEST_DECISION_SQL,
    "latest_decision_tz": LATEST_DECISION_TZ_SQL,
    "existence_flags": EXISTENCE_FLAGS_SQL,
    "cents_to_dollars": CENTS_TO_DOLLARS_SQL,
    "reason_lookup": REASON_LOOKUP_SQL,
    "dropped_loans": DROPPED_LOANS_SQL,
    "score_fallback_usage": SCORE_FALLBACK_USAGE_SQL,
    "weekly_score_coverage": WEEKLY_SCORE_COVERAGE_SQL,
    "unscored_loan_reasons": UNSCORED_LOAN_REASONS_SQL,
    "fraud_reason_type_counts": FRAUD_REASON_TYPE_COUNTS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "roc_points": ROC_POINTS_SQL,
    "pr_points": PR_POINTS_SQL,
    "period_row_counts": PERIOD_ROW_COUNTS_SQL,
    "decision_score_quality": DECISION_SCORE_QUALITY_SQL,
    "latest_score_stream": LATEST_SCORE_STREAM_SQL,
    "weekly_score_stream": WEEKLY_SCORE_STREAM_SQL,
    "decision_cleanup": DECISION_CLEANUP_SQL,
    "weekly_metrics_merge": WEEKLY_METRICS_SQL,
    "base_table_upsert": BASE_TABLE_SQL,
    "report_run": REPORT_RUN_SQL,
    "weekly_display": WEEKLY_DISPLAY_SQL,
    "source_quality_report": SOURCE_QUALITY_REPORT_SQL,
    "score_key_usage": SCORE_KEY_USAGE_SQL,
    "metric_drift": METRIC_DRIFT_SQL,
    "weekly_vs_baseline": WEEKLY_VS_BASELINE_SQL,
    "missed_fraud_cases": MISSED_FRAUD_CASES_SQL,
    "label_maturity_curve": LABEL_MATURITY_CURVE_SQL,
    "weekly_score_psi": WEEKLY_SCORE_PSI_SQL,
    "missed_fraud_words": MISSED_FRAUD_WORDS_SQL,
    "decision_outcome_metrics": DECISION_OUTCOME_METRICS_SQL,
    "model_version_comparison": MODEL_VERSION_COMPARISON_SQL,
    "change_drivers": CHANGE_DRIVERS_SQL,
    "score_calibration": SCORE_CALIBRATION_SQL,
    "threshold_backtest": THRESHOLD_BACKTEST_SQL,
}
