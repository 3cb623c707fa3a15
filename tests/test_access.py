"""Tests for role extracts and data masking. All personal data and secrets are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from clubstats.access.extracts import RoleExtracts, StaleExtractsError, build_role_view
from clubstats.access.masking import ANALYST_RULES, MaskingRule, mask_columns
from clubstats.access.policy import AccessDeniedError, Grant
from clubstats.access.violations import role_violations
from clubstats.model import UnknownTableError
from clubstats.sources.database import Database
from tests.support.tables import frame, records, tuples, write_tables


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory) -> Database:
    member_pii = dict(
        member_name="Ana Ñu 💪",
        email=" Ana@Example.test ",
        phone="+0 12-3",
        birth_date=date(1990, 5, 1),
    )
    return Database(
        spark,
        write_tables(
            tmp_path_factory.mktemp("club"),
            members=[
                member_pii | dict(member_id=1, segment="plus"),
                dict(member_id=2, email=" "),
            ],
            trainers=[dict(trainer_id=7), dict(trainer_id=8)],
            schedules=[
                dict(schedule_id=n, trainer_id=trainer_id)
                for n, trainer_id in enumerate([7, 8, 99])
            ],
            enrollments=[
                dict(enrollment_id=n, member_id=member_id, schedule_id=schedule_id)
                for n, (member_id, schedule_id) in enumerate(
                    [(1, 0), (1, 0), (2, 1), (2, 2), (55, 0)]
                )
            ],
        ),
    )


def test_trainer_extracts_apply_row_filters_and_mask_members(spark, db, out):
    extracts = RoleExtracts(spark, out)
    extracts.write(db)
    assert records(extracts.fetch("trainer", "members", 7)) == [
        dict(member_id=1, member_name="*** ** *", segment="plus")
    ]
    assert tuples(
        extracts.fetch("trainer", "enrollments", 8).select("enrollment_id")
    ) == [(2,)]
    assert extracts.fetch("trainer", "schedules", 99).isEmpty()
    assert extracts.fetch("reception", "people.members").count() == 2
    for denied_args in [
        ("trainer", "members"),
        ("trainer", "payments", 7),
        ("reception", "trainers"),
        ("guest", "classes"),
    ]:
        with pytest.raises(AccessDeniedError):
            extracts.fetch(*denied_args)
    with pytest.raises(UnknownTableError):
        extracts.fetch("manager", "salaries")


def test_write_is_blocked_when_existing_extracts_violate_current_policy(spark, db, out):
    name_rules = {"name": MaskingRule("member_name")}
    plan_rules = {"plan": MaskingRule("segment")}
    for broader_grant in (
        Grant(True, name_rules),
        Grant(columns=name_rules),
        Grant(columns=name_rules | plan_rules),
        Grant(columns=name_rules | plan_rules),
    ):
        RoleExtracts(spark, out, {"reception": {"members": broader_grant}}).write(db)
    for narrower_grant in (
        None,
        Grant(columns=plan_rules),
        Grant(True, name_rules | plan_rules),
    ):
        extracts = RoleExtracts(spark, out, {"reception": {"members": narrower_grant}})
        with pytest.raises(StaleExtractsError, match="reception/members"):
            extracts.write(db)
        with pytest.raises(AccessDeniedError):
            extracts.fetch("reception", "members", 7)
    with pytest.raises(StaleExtractsError, match="reception/members"):
        RoleExtracts(spark, out, {"manager": {"classes": Grant()}}).write(db)
    assert [path.name for path in Path(out).iterdir()] == ["reception"]


def test_role_views_deny_access_to_feeds(db):
    with pytest.raises(AccessDeniedError):
        build_role_view(db, "manager", "audit_events")


def test_custom_policy_applies_to_extracts_and_violations(spark, db, out):
    policy = {
        "analyst": {
            "members": Grant(columns={"born": MaskingRule("birth_date", "year")})
        }
    }
    manifest_df = RoleExtracts(spark, out, policy).write(db)
    assert manifest_df.count() == 8
    assert tuples(manifest_df.where("allowed")) == [("analyst", "members", True, 2, 1)]
    event_rows = [
        (1, "analyst", "members"),
        (2, "analyst", "classes"),
        (3, "manager", "members"),
    ]
    events_df = frame(
        spark, "audit_events", "event_id role_name table_name", event_rows
    )
    violations_df = role_violations(
        events_df, db["enrollments"], db["schedules"], policy
    )
    assert tuples(violations_df.select("event_id", "reason")) == [
        (2, "table_denied"),
        (3, "unknown_role"),
    ]


def test_masking_preserves_nulls_and_normalizes_emails(db):
    def pseudonymize(text: str) -> str:
        return hashlib.sha256(f"señuelo{text}".encode()).hexdigest()

    assert set(tuples(mask_columns(db["members"], ANALYST_RULES, "señuelo"))) == {
        (
            pseudonymize("1"),
            pseudonymize("ana@example.test"),
            "*** ** *",
            "+* **-*",
            1990,
            "plus",
            None,
        ),
        (pseudonymize("2"), *[None] * 6),
    }


def test_secret_is_not_exposed_in_query_plans(db, capsys):
    masked_df = mask_columns(db["members"], ANALYST_RULES, "made-up-key")
    masked_df.collect()
    masked_df.explain("extended")
    assert "made-up-key" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "rules", [ANALYST_RULES, {"name": MaskingRule("member_name", "scramble")}]
)
def test_masking_rejects_missing_secret_or_unknown_method(db, rules):
    with pytest.raises(ValueError):
        mask_columns(db["members"], rules, secret="")
