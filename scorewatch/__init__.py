"""Monitoring of binary classifiers on Spark.

Build a loan-level table of labels, model scores and amounts from warehouse tables, threshold
the score, and compute model-quality metrics per week, per comparison period and for a launch
baseline, all as DataFrame plans.
"""

from .config import MonitorConfig, Period

__all__ = ["MonitorConfig", "Period"]
