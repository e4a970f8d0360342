"""Configuration of a monitoring run: column roles, score keys, threshold and periods.

Every operator takes its column names and constants from a :class:`MonitorConfig`, so the
same code monitors any binary classifier whose scores arrive in a JSON column.  Periods are
values, not code: a :class:`Period` is a pair of anchored day offsets, and the presets below
describe the comparison windows of the fraud report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Model keys inside the decision JSON.  The current model is read from its preferred key and,
# when that carries no score, from its later fallback key; the retired model is kept for audits.
CURRENT_MODEL_KEY = "risk/en-US/2.0.0"
FALLBACK_MODEL_KEY = "risk/en-US/2.0.0/alt"
RETIRED_MODEL_KEY = "risk/en-US/1.0.0"

# Loan statuses that count as an issued loan, matched exactly (case and spaces matter).
ISSUED_STATUSES = ("current", "late", "paid_off", "charged_off")

# The ten metrics of the published weekly, period and baseline reports, in report order.
REPORT_METRICS = (
    "precision",
    "recall",
    "f1score",
    "auc_pr",
    "auc_roc",
    "fraud_rate",
    "avg_score",
    "false_positive_rate",
    "fraudmissed_dollar",
    "fraudmissed_dollar_rate",
)

# The same ten plus the dollar fraud rate, as the module and trial variants report them.
REPORT_METRICS_WITH_DOLLAR_RATE = REPORT_METRICS + ("fraudrate_dollar",)

# Anchors a period bound can be measured from.
AS_OF = "as_of"
MODEL_START = "model_start"
FIRST_SEEN = "first_seen"


@dataclass(frozen=True)
class Period:
    """A slice of the scored table on event time: ``[start, end)`` by default.

    ``start`` and ``end`` are ``(anchor, day_offset)`` pairs; ``end=None`` leaves the period
    open-ended.  ``include_start=False`` excludes the start instant as well, which is how a
    comparison on full timestamps against midnight bounds behaves.
    """

    name: str
    start: tuple[str, int]
    end: tuple[str, int] | None = None
    include_start: bool = True


# Comparison windows.  The default: last 30 days, the 30 days before, and everything from
# one month after the first scored loan.
DEFAULT_PERIODS = (
    Period("last30", (AS_OF, -30), (AS_OF, 0)),
    Period("overall", (FIRST_SEEN, 30), None),
    Period("prev30", (AS_OF, -60), (AS_OF, -30)),
)
EXCLUSIVE_PERIODS = tuple(replace(p, include_start=False) for p in DEFAULT_PERIODS)
MODULE_PERIODS = (
    Period("last30", (AS_OF, -30), (AS_OF, 0), include_start=False),
    Period("overall", (FIRST_SEEN, 0), (FIRST_SEEN, 30), include_start=False),
    Period("prev30", (AS_OF, -60), (AS_OF, -30), include_start=False),
)
TRIAL_PERIODS = (
    Period("last30", (AS_OF, -30), (AS_OF, 0)),
    Period("overall", (FIRST_SEEN, 30), (FIRST_SEEN, 60)),
    Period("prev30", (AS_OF, -60), (AS_OF, -30)),
)

# Launch baselines: the 60 days after launch by default.
DEFAULT_BASELINE = Period("baseline", (MODEL_START, 0), (MODEL_START, 60))
MODULE_BASELINE = Period("baseline", (MODEL_START, 0), (MODEL_START, 30), include_start=False)
TRIAL_BASELINE = Period("baseline", (MODEL_START, 0), (FIRST_SEEN, 60))


@dataclass(frozen=True)
class MonitorConfig:
    """Column roles and constants of one monitored model.

    ``as_of`` is the report date; ``None`` means the day on which the configuration is made, so that
    all bounds of a run agree.  ``score_keys`` are tried in order; the first one is the preferred key.
    ``grain`` is the calendar bucket of the base table: week, month or day.
    ``decision_tz`` is ``(source_zone, target_zone)``: decision times are read as wall-clock
    time in the source zone and compared with loan times in the target zone.
    """

    model_start: dt.date = dt.date(2018, 9, 15)
    threshold: float = 0.05
    as_of: dt.date | None = None
    score_keys: tuple[str, ...] = (CURRENT_MODEL_KEY, FALLBACK_MODEL_KEY)
    retired_key: str = RETIRED_MODEL_KEY
    issued_statuses: tuple[str, ...] = ISSUED_STATUSES
    event_time: str = "created_date"
    bucket: str = "created_week"
    grain: str = "week"
    label: str = "suspected_fraud"
    prediction: str = "prediction"
    score: str = "score_5"
    amount: str = "loan_amount"
    decision_tz: tuple[str, str] | None = None
    keep_log_duplicates: bool = False
    periods: tuple[Period, ...] = field(default=DEFAULT_PERIODS)
    baseline: Period = DEFAULT_BASELINE

    def __post_init__(self) -> None:
        if self.as_of is None:
            object.__setattr__(self, "as_of", dt.date.today())

    def with_(self, **changes) -> "MonitorConfig":
        return replace(self, **changes)
