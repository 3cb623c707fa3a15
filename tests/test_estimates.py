"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from clubstats.analytics.jobs import (
    approx_active_members,
    approx_class_overlap,
    approx_payment_quantiles,
)
from clubstats.audit.jobs import approx_busiest_logins
from tests.support.by_hand import get_class_visits
from tests.support.tables import read_table, tuples, utc, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write tables whose cardinality is too high for any of the sketches to represent exactly."""
    day, row_ids = date(2024, 3, 5), range(90_000)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        classes=[dict(class_id=n) for n in range(4)],
        schedules=[dict(schedule_id=n, class_id=n) for n in range(4)],
        enrollments=[
            dict(member_id=n * n % 70_001, schedule_id=n % 7 % 4, enrolled_on=day)
            for n in row_ids
        ],
        payments=[
            dict(paid_on=day, amount=Decimal(n * n % 70_001 - 500) / 100)
            for n in row_ids
        ],
        audit_events=[
            dict(
                ts=utc("2025-01-02"), principal_id=n if n % 4 else -math.isqrt(n % 401)
            )
            for n in row_ids
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_members_within_error_bounds(spark, data_dir):
    members_by_group = defaultdict(list)
    for visit in get_class_visits(data_dir):
        if visit["member_id"] is not None and (day := visit["enrolled_on"]):
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                members_by_group[visit["class_id"], period].append(visit["member_id"])
                members_by_group[None, period].append(visit["member_id"])
    rows = tuples(approx_active_members(spark, data_dir))
    assert [row[:3] for row in rows] == tuples(
        (*key, len(member_ids)) for key, member_ids in members_by_group.items()
    )
    for class_id, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(members_by_group[class_id, period])), rel=0.03, abs=1
        )


def test_approx_payment_quantiles_within_error_bounds(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in read_table(data_dir, "payments"):
        if row["paid_on"] and row["amount"] is not None:
            concept = "(none)" if row["concept"] is None else row["concept"]
            amounts_by_group[row["paid_on"].replace(day=1), concept].append(
                row["amount"]
            )
    rows = tuples(approx_payment_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == tuples(
        (*key, len(amounts)) for key, amounts in amounts_by_group.items()
    )
    for month, concept, n, *estimates in rows:
        amounts = sorted(amounts_by_group[month, concept])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in amounts[
                    max(math.floor((q - 0.005) * n), 1) - 1 : math.ceil((q + 0.005) * n)
                ]
            )


def test_approx_class_overlap_within_error_bounds(spark, data_dir):
    class_members = defaultdict(set)
    for visit in get_class_visits(data_dir):
        if visit["member_id"] is not None:
            class_members[visit["class_id"]].add(visit["member_id"])
    rows = tuples(approx_class_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(class_members), 2))
    for a, b, estimate in rows:
        assert estimate == pytest.approx(
            len(class_members[a] & class_members[b])
            / len(class_members[a] | class_members[b]),
            abs=0.03,
        )


def test_approx_busiest_logins_within_error_bounds(spark, data_dir):
    events = [
        row
        for row in read_table(data_dir, "audit_events")
        if row["principal_id"] is not None
    ]
    daily_counts = Counter(event["ts"].date() for event in events)
    principal_counts = Counter(
        (event["ts"].date(), event["principal_id"]) for event in events
    )
    rows = tuples(approx_busiest_logins(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        key for key, n in principal_counts.items() if n * 50 >= daily_counts[key[0]]
    }
    for day, principal_id, estimate, daily_total in rows:
        assert (
            daily_total
            == daily_counts[day]
            <= principal_counts[day, principal_id] * 100
        )
        assert estimate == pytest.approx(
            principal_counts[day, principal_id], abs=daily_total / 1000
        )
