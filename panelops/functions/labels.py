"""Canonical labels for codes and aliases, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run status codes and their labels.
RUN_STATUS_LABELS = {2: "waiting", 0: "running", 1: "success", -1: "failed", -2: "timeout"}

# Monitor frequency aliases: each alias and the canonical word it stands for.
FREQUENCY_ALIASES = {
    "daily": "daily",
    "1d": "daily",
    "weekly": "weekly",
    "1w": "weekly",
    "monthly": "monthly",
    "1m": "monthly",
}

# Default anomaly threshold per monitor frequency.
DEFAULT_THRESHOLDS = {"daily": 0.30, "weekly": 0.40, "monthly": 0.50}

DEFAULT_CATEGORY = "ops"


def _strip(c: Column) -> Column:
    """Python-style strip of outer white space (``trim`` removes spaces only)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def monitor_frequency(c: Column) -> Column:
    """Monitor frequency word; null, empty and unknown values mean daily.

    Note: '1m' is monthly for monitors, while for bars it is one minute.
    """
    key = F.lower(_strip(c))
    mapping = F.create_map(*[x for kv in FREQUENCY_ALIASES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(mapping, key), F.lit("daily"))


def default_threshold(freq: Column) -> Column:
    return (
        F.when(freq == "weekly", F.lit(DEFAULT_THRESHOLDS["weekly"]))
        .when(freq == "monthly", F.lit(DEFAULT_THRESHOLDS["monthly"]))
        .otherwise(F.lit(DEFAULT_THRESHOLDS["daily"]))
    )


def effective_threshold(pct: Column, freq: Column) -> Column:
    """Threshold as a fraction: null or non-positive means the frequency default; above 1 is a percent."""
    v = pct.cast("double")
    return F.when(v.isNull() | (v <= 0), default_threshold(freq)).when(v > 1, v / 100.0).otherwise(v)


def run_status_label(status: Column) -> Column:
    expr = None
    for code, label in RUN_STATUS_LABELS.items():
        expr = F.when(status == code, F.lit(label)) if expr is None else expr.when(status == code, F.lit(label))
    return expr


def task_category(c: Column) -> Column:
    return F.coalesce(c, F.lit(DEFAULT_CATEGORY))


def os_family(os_type: Column) -> Column:
    """'windows' when the OS text contains 'win' (any case), else 'linux'."""
    return F.when(F.lower(os_type).contains("win"), F.lit("windows")).otherwise(F.lit("linux"))


def trigger_mode(has_parents: Column, cron_expr: Column) -> Column:
    """'dag' for a task with parents, else 'cron' when it has a schedule, else 'manual'."""
    has_cron = cron_expr.isNotNull() & (_strip(cron_expr) != "")
    return F.when(has_parents, F.lit("dag")).when(has_cron, F.lit("cron")).otherwise(F.lit("manual"))


strip = _strip
