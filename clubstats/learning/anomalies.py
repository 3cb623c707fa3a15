"""Detect anomalies in daily staff activity relative to each role's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.audit.rules import get_deduplicated_events
from clubstats.functions.text import fill_missing_label
from clubstats.operators.ordered import group_and_sort, position
from clubstats.operators.skew import lookup
from clubstats.plans.lineage import materialize

STAFF_DAY_KEYS = ["principal_id", "day"]
BEHAVIOR_FEATURES = ("hours", "machines", "actions")
SIGNALS = (*BEHAVIOR_FEATURES, "volume")

# Smoothing term: the assumed share of a day's events for a value not seen on any other day.
UNSEEN_PROBABILITY = 0.001

# Standard deviation floor, in bits. Prevents small differences from inflating scores in low-variance roles.
MIN_SPREAD = 0.5

# Event count at which a day's score is halved, since a few events provide little evidence.
SPARSE_DAY_EVENTS = 3


def _count_feature_values(events: DataFrame) -> DataFrame:
    """Count events by staff day, role, feature (``habit``) and ``value``."""
    feature_exprs = {
        "hours": F.hour("ts").cast("string"),
        "machines": fill_missing_label("client_host"),
        "actions": F.concat_ws(
            " ", "action", "table_name", F.when(~F.col("succeeded"), "failed")
        ),
    }
    event_features = get_deduplicated_events(
        events,
        F.isnotnull("principal_id"),
        "principal_id",
        F.to_date("ts").alias("day"),
        "role_name",
        *(feature_exprs[feature].alias(feature) for feature in BEHAVIOR_FEATURES),
    )
    keys = [*STAFF_DAY_KEYS, "role_name"]
    return materialize(
        event_features.unpivot(keys, list(BEHAVIOR_FEATURES), "habit", "value")
        .groupBy(*keys, "habit", "value")
        .count()
    )


def _summarize_staff_days(feature_counts: DataFrame) -> DataFrame:
    """Return each staff day's event count and the principal's most frequent role.

    The role is inferred per principal because failed login events have no role.
    """
    event_counts = feature_counts.where(F.col("habit") == BEHAVIOR_FEATURES[0])
    primary_roles = (
        event_counts.where(F.isnotnull("role_name"))
        .groupBy("principal_id", "role_name")
        .agg(F.sum("count").alias("n"))
        .groupBy("principal_id")
        .agg(F.max(F.struct("n", "role_name"))["role_name"].alias("role_name"))
    )
    staff_days = event_counts.groupBy(*STAFF_DAY_KEYS).agg(
        F.sum("count").alias("n_events")
    )
    return materialize(
        staff_days.join(primary_roles, "principal_id", "left").withColumn(
            "role_name", fill_missing_label("role_name")
        )
    )


def _compute_surprisal(feature_counts: DataFrame, staff_days: DataFrame) -> DataFrame:
    """Compute mean surprisal in bits per staff day and feature against a leave-one-out baseline.

    Days are weighted equally so one high-volume principal cannot dominate the baseline. Hours and
    actions are compared with the role's distribution. Machines are compared with the principal's
    own, smoothed by adding the role's as one extra day to handle principals with little history.
    """
    value_keys = ["role_name", "habit", "value"]
    shares = materialize(
        feature_counts.drop("role_name")
        .join(staff_days, STAFF_DAY_KEYS)
        .groupBy(*STAFF_DAY_KEYS, *value_keys)
        .agg(F.sum(F.col("count") / F.col("n_events")).alias("share"))
    )
    share, enriched = F.col("share"), shares
    for scope, keys in (("role", ["role_name"]), ("own", ["principal_id"])):
        share_totals = shares.groupBy(*keys, "habit", "value").agg(
            F.sum("share").alias(f"{scope}_seen")
        )
        enriched = lookup(enriched, share_totals, [*keys, "habit", "value"])
        enriched = lookup(
            enriched,
            staff_days.groupBy(*keys).agg(F.count("*").alias(f"{scope}_days")),
            keys,
        )
    role_prob = (F.col("role_seen") - share + UNSEEN_PROBABILITY) / F.col("role_days")
    principal_prob = (
        F.col("own_seen") - share + F.greatest(role_prob, F.lit(UNSEEN_PROBABILITY))
    ) / F.col("own_days")
    surprisal = -share * F.log2(
        F.when(F.col("habit") == "machines", principal_prob).otherwise(role_prob)
    )
    return enriched.groupBy(*STAFF_DAY_KEYS).agg(
        *(
            F.sum(F.when(F.col("habit") == feature, surprisal)).alias(feature)
            for feature in BEHAVIOR_FEATURES
        )
    )


def rank_staff_anomalies(events: DataFrame) -> DataFrame:
    """Rank all staff days by descending anomaly score.

    ``unusual_hours``, ``unusual_machines``, ``unusual_actions`` and ``unusual_volume`` are z-scores
    within the role, floored at 0. ``score`` combines them, and ``main_reason`` names the largest.
    """
    feature_counts = _count_feature_values(events)
    staff_days = _summarize_staff_days(feature_counts)
    surprisal = _compute_surprisal(feature_counts, staff_days)
    daily_signals = materialize(
        staff_days.join(surprisal, STAFF_DAY_KEYS).withColumn(
            "volume", F.log2("n_events")
        )
    )
    role_stats = daily_signals.groupBy("role_name").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in SIGNALS),
        *(
            F.greatest(F.stddev_pop(name), F.lit(MIN_SPREAD)).alias(f"spread_{name}")
            for name in SIGNALS
        ),
    )
    z_scores = {
        name: F.round(
            F.greatest(
                (F.col(name) - F.col(f"mean_{name}")) / F.col(f"spread_{name}"),
                F.lit(0.0),
            ),
            6,
        )
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(z_scores[name].alias("excess"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    weight = F.col("n_events") / (F.col("n_events") + SPARSE_DAY_EVENTS)
    scored = lookup(daily_signals, role_stats, ["role_name"]).select(
        *STAFF_DAY_KEYS,
        "role_name",
        "n_events",
        *(z_scores[name].alias(f"unusual_{name}") for name in SIGNALS),
        F.when(top_signal["excess"] > 0, top_signal["name"]).alias("main_reason"),
        (weight * F.sqrt(sum(z_score**2 for z_score in z_scores.values()))).alias(
            "score"
        ),
    )
    return (
        group_and_sort(materialize(scored), [], [-F.col("score"), *STAFF_DAY_KEYS])
        .with_running(anomaly_rank=position())
        .rows
    )
