"""Access control jobs for the tables in ``data_dir``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clubstats.access import extracts, violations
from clubstats.access.masking import ANALYST_RULES, MaskingRule, mask_columns
from clubstats.access.policy import DEFAULT_POLICY, Policy
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.clustered import write_clustered
from clubstats.sources.database import Database
from clubstats.sources.stored import publish

# For demos only. This value is public and offers no protection: real extracts need their own secret.
DEMO_SECRET = "demo-secret:"


def role_view(
    spark: SparkSession,
    data_dir: str,
    role: str = "trainer",
    table: str = "members",
    principal_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Preview a table as seen by a role, or by a single principal with that role."""
    view = extracts.build_role_view(Database(spark, data_dir), role, table, policy)
    return (
        view
        if principal_id is None
        else extracts.filter_for_principal(view, principal_id)
    )


def role_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each role's extracts and return a manifest of granted and denied tables."""
    root = f"{resolve_output_dir(spark, out_dir)}/extracts"
    return extracts.RoleExtracts(spark, root, policy).write(Database(spark, data_dir))


def trainer_rosters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write masked session rosters, sorted to enable data skipping when filtering by trainer."""
    db = Database(spark, data_dir)
    rosters = extracts.trainer_rosters(
        db["trainers"], db["schedules"], db["enrollments"], db["members"]
    )
    path = f"{resolve_output_dir(spark, out_dir)}/trainer_rosters"
    return write_clustered(
        rosters, path, ["trainer_id", "schedule_id", "enrollment_id"]
    ).read()


def mask_sensitive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str = DEMO_SECRET,
    rules: Mapping[str, MaskingRule] = ANALYST_RULES,
) -> DataFrame:
    """Write a members extract for analysts, with PII pseudonymized or redacted."""
    return publish(
        mask_columns(Database(spark, data_dir)["members"], rules, secret),
        out_dir,
        "masked_members",
    )


def role_violations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check audit events against the role policy and return the violations."""
    db = Database(spark, data_dir)
    return violations.role_violations(
        db["audit_events"], db["enrollments"], db["schedules"], policy
    )
