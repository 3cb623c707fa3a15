"""Detect audit events that violate the role policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.access.policy import DEFAULT_POLICY, TABLE_WILDCARD, Policy, find_grant
from clubstats.audit.rules import get_deduplicated_events

EVENT_COLUMNS = ("ts", "principal_id", "role_name", "action", "table_name", "succeeded")


def _is_granted(policy: Policy) -> Column:
    """Build a predicate for whether the policy grants an event's role access to its table."""
    table_col = F.col("table_name")
    is_granted = F.lit(False)
    for role, grants in policy.items():
        if grants.get(TABLE_WILDCARD):
            is_table_allowed = ~table_col.isin(
                [name for name, grant in grants.items() if not grant]
            )
        else:
            is_table_allowed = table_col.isin(
                [name for name, grant in grants.items() if grant]
            )
        is_granted |= F.col("role_name").eqNullSafe(role) & is_table_allowed
    return is_granted


def role_violations(
    events: DataFrame,
    enrollments: DataFrame,
    schedules: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return events involving an unknown role, a denied table, or an enrollment in another trainer's session."""
    role_col = F.col("role_name")
    table_col = F.col("table_name")
    reason = F.when(role_col.isin(list(policy)), "table_denied").otherwise(
        "unknown_role"
    )
    table_violations = get_deduplicated_events(
        events, table_col.isNotNull() & ~_is_granted(policy), *EVENT_COLUMNS
    ).withColumn("reason", reason)

    restricted_roles = [
        role
        for role in policy
        if (grant := find_grant(policy, role, "enrollments")) and grant.own_rows
    ]
    row_violations = (
        get_deduplicated_events(
            events,
            role_col.isin(restricted_roles) & (table_col == "enrollments"),
            *EVENT_COLUMNS,
            "row_id",
        )
        .join(enrollments, F.col("row_id") == F.col("enrollment_id"))
        .join(schedules, "schedule_id")
        .where(F.col("trainer_id") != F.col("principal_id"))
        .select("event_id", *EVENT_COLUMNS, F.lit("foreign_row").alias("reason"))
    )
    return table_violations.unionByName(row_violations)
