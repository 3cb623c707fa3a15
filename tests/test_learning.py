"""Tests for the ML jobs: holdout accuracy, data leakage, and handling of edge-case and empty inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clubstats.catalog import get_area_jobs
from clubstats.learning.demand import forecast_chain_total
from clubstats.learning.jobs import CUTOFF, score_staff_anomalies
from clubstats.learning.models import LABEL, Features, build_classifier, train_and_save
from clubstats.session import prepare
from clubstats.sources.stored import StoredTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.by_hand import get_class_visits
from tests.support.scans import collect_task_metrics
from tests.support.tables import read_table, records, tuples, utc, write_tables

JOBS = get_area_jobs("learning")
HELD_OUT_MONTHS = [date(2024, month, 1) for month in (10, 11, 12)]
parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories. ``other_future`` differs from ``awkward`` only on or after the cutoff."""
    tables = generate_edge_case_tables()
    for row in tables["payments"]:
        if row["paid_on"] and row["paid_on"] >= CUTOFF:
            row.update(member_id=2, amount=Decimal(777))
    for row in tables["enrollments"]:
        if row["enrolled_on"] and row["enrolled_on"] >= CUTOFF:
            row.update(attended=not row["attended"])
    tables["enrollments"] += [
        dict(
            enrollment_id=9000 + n,
            member_id=n,
            schedule_id=7,
            enrolled_on=CUTOFF,
            attended=False,
        )
        for n in range(30)
    ]
    perturbed_dir = write_tables(tmp_path_factory.mktemp("future"), **tables)
    return dict(
        sample=sample_dir,
        awkward=awkward_dir,
        empty=empty_dir,
        other_future=perturbed_dir,
    )


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("learned")


@pytest.fixture(scope="module")
def result(spark, pool, folders, outputs):
    """Submit every job on every dataset and return a function that fetches a run's output rows."""

    def run_job(name: str, dataset: str) -> list[tuple]:
        extra_args = [] if name == "score_staff_anomalies" else [str(outputs / dataset)]
        return tuples(JOBS[name](spark, folders[dataset], *extra_args))

    futures = {
        (name, dataset): pool.submit(run_job, name, dataset)
        for name in JOBS
        for dataset in folders
    }
    return lambda name, dataset: futures[name, dataset].result()


def auc(rows: list[tuple]) -> float:
    labeled = pd.DataFrame(
        [row[1:] for row in rows if row[2] is not None], columns=["score", "yes"]
    )
    n_pos = labeled.yes.sum()
    n_neg = (~labeled.yes).sum()
    return (labeled.score.rank()[labeled.yes].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def get_dated_payments_by_member(data_dir: str) -> dict[int, list[dict]]:
    """Group payments by member ID, skipping null dates and unknown members."""
    payments_by_member = {
        member["member_id"]: [] for member in read_table(data_dir, "members")
    }
    for row in read_table(data_dir, "payments"):
        if row["paid_on"] and row["member_id"] in payments_by_member:
            payments_by_member[row["member_id"]].append(
                row | {"month": row["paid_on"].replace(day=1)}
            )
    return payments_by_member


@parametrize_datasets
def test_lapse_is_scored_for_every_current_payer(result, folders, tables):
    months_by_member = {
        member: {row["month"] for row in rows}
        for member, rows in get_dated_payments_by_member(folders[tables]).items()
    }
    rows = result("predict_member_lapse", tables)
    assert [(member, lapsed) for member, _, lapsed in rows] == sorted(
        (member, months.isdisjoint(HELD_OUT_MONTHS))
        for member, months in months_by_member.items()
        if date(2024, 9, 1) in months
    )
    assert all(0 <= probability <= 1 for _, probability, _ in rows)


@parametrize_datasets
def test_no_show_is_scored_for_every_holdout_enrollment(result, folders, tables):
    enrollments = [
        row
        for row in read_table(folders[tables], "enrollments")
        if (row["enrolled_on"] or date.min) >= CUTOFF
    ]
    rows = result("predict_no_shows", tables)
    assert [(enrollment_id, no_show) for enrollment_id, _, no_show in rows] == tuples(
        (row["enrollment_id"], None if row["attended"] is None else not row["attended"])
        for row in enrollments
    )
    assert all(0 <= probability <= 1 for _, probability, _ in rows)


@pytest.mark.parametrize(
    "name, table, floor",
    [
        ("predict_member_lapse", "member_lapse", 0.7),
        ("predict_no_shows", "no_shows", 0.68),
    ],
)
def test_classifiers_meet_auc_threshold_and_report_metrics(
    spark, result, outputs, name, table, floor
):
    holdout_auc = auc(result(name, "sample"))
    [report] = records(StoredTable(spark, f"{outputs}/sample/{table}_quality").read())
    assert holdout_auc >= floor
    assert report["binned_auc"] == pytest.approx(holdout_auc, abs=0.002)
    assert report["predicted_rate"] == pytest.approx(report["actual_rate"], abs=0.05)
    assert len(list(outputs.glob(f"sample/{table}_models/*/metadata"))) == 1


@parametrize_datasets
def test_revenue_is_forecast_for_every_past_payer(result, folders, tables):
    walk_in_ids = {
        row["member_id"]
        for row in read_table(folders[tables], "members")
        if row["segment"] == "walk_in"
    }
    rows = result("forecast_member_revenue", tables)
    assert [(member, actual) for member, _, actual in rows] == sorted(
        (
            member,
            sum(
                row["amount"] or 0
                for row in payments
                if row["month"] in HELD_OUT_MONTHS
            ),
        )
        for member, payments in get_dated_payments_by_member(folders[tables]).items()
        if member not in walk_in_ids
        and any(row["paid_on"] < CUTOFF for row in payments)
    )
    assert all(math.isfinite(forecast) for _, forecast, _ in rows)


def test_revenue_forecast_beats_mean_baseline(result):
    _, forecast, actual = np.array(
        result("forecast_member_revenue", "sample"), dtype=float
    ).T
    assert np.abs(forecast - actual).sum() <= 0.5 * np.abs(actual.mean() - actual).sum()


def count_monthly_visits(data_dir: str) -> Counter:
    visits = (visit for visit in get_class_visits(data_dir) if visit["enrolled_on"])
    return Counter(
        (visit["class_id"], visit["enrolled_on"].replace(day=1)) for visit in visits
    )


@parametrize_datasets
def test_demand_is_forecast_for_every_class_and_month(result, folders, tables):
    counts = count_monthly_visits(folders[tables])
    rows = result("forecast_class_demand", tables)
    assert [(class_id, month, actual) for class_id, month, _, actual in rows] == sorted(
        (row["class_id"], month, counts[row["class_id"], month])
        for row in read_table(folders[tables], "classes")
        for month in HELD_OUT_MONTHS
    )
    assert all(0 <= forecast < math.inf for _, _, forecast, _ in rows)


def test_demand_forecast_beats_last_month_baseline(result, sample_dir):
    counts = count_monthly_visits(sample_dir)
    rows = result("forecast_class_demand", "sample")
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert error < sum(
        abs(counts[class_id, date(2024, 9, 1)] - actual)
        for class_id, _, _, actual in rows
    )


def test_chain_forecast_scales_prior_year_seasonality_to_current_level():
    totals = (
        {month: 100 for month in range(-18, -6)}
        | {month: 200 for month in range(-6, 0)}
        | {-11: 150}
    )
    assert [forecast_chain_total(totals, 0, horizon) for horizon in range(3)] == [
        200,
        300,
        200,
    ]
    assert forecast_chain_total({-1: 40, -2: 20}, 0, 0) == 30
    assert forecast_chain_total({}, 0, 0) == 0


def get_visited_classes(data_dir: str, held_out: bool) -> dict[int, set[int]]:
    member_ids = {row["member_id"] for row in read_table(data_dir, "members")}
    classes_by_member = defaultdict(set)
    for visit in get_class_visits(data_dir):
        if (
            visit["member_id"] in member_ids
            and visit["enrolled_on"]
            and (visit["enrolled_on"] >= CUTOFF) == held_out
        ):
            classes_by_member[visit["member_id"]].add(visit["class_id"])
    return classes_by_member


@parametrize_datasets
def test_recommends_unvisited_classes_by_score_for_members_with_history(
    result, folders, tables
):
    class_ids = {row["class_id"] for row in read_table(folders[tables], "classes")}
    history = get_visited_classes(folders[tables], held_out=False)
    recommendations = defaultdict(list)
    for member, *recommendation in result("recommend_classes", tables):
        recommendations[member].append(recommendation)
    assert recommendations.keys() == {
        member for member, visited in history.items() if visited != class_ids
    }
    for member, member_recommendations in recommendations.items():
        ranks, recommended_ids, scores = zip(*member_recommendations)
        unvisited = class_ids - history[member]
        assert ranks == (1, 2, 3, 4, 5)[: len(unvisited)]
        assert len(unvisited.intersection(recommended_ids)) == len(recommended_ids)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_and_report_metrics(
    spark, result, outputs, sample_dir
):
    history = get_visited_classes(sample_dir, held_out=False)
    holdout = get_visited_classes(sample_dir, held_out=True)
    member_counts = Counter(
        class_id for visited in history.values() for class_id in visited
    )
    class_ids = [row["class_id"] for row in read_table(sample_dir, "classes")]
    by_popularity = sorted(
        class_ids, key=lambda class_id: (-member_counts[class_id], class_id)
    )
    baseline_hits = sum(
        len(
            holdout[member].intersection(
                [c for c in by_popularity if c not in visited][:5]
            )
        )
        for member, visited in history.items()
    )
    hits = sum(
        class_id in holdout[member]
        for member, _, class_id, _ in result("recommend_classes", "sample")
    )
    assert hits >= 1.5 * baseline_hits
    assert tuples(
        StoredTable(spark, f"{outputs}/sample/recommendations_quality").read()
    )[0][:2] == (hits, baseline_hits)


@parametrize_datasets
def test_clusters_have_low_variance_and_correct_centroid_distances(
    spark, result, folders, outputs, tables
):
    member_ids = {row["member_id"] for row in read_table(folders[tables], "members")}
    bookings = defaultdict(Counter)
    for visit in get_class_visits(folders[tables]):
        if visit["member_id"] in member_ids and visit["category"] is not None:
            bookings[visit["member_id"]][visit["category"]] += 1
    rows = result("cluster_members", tables)
    assert [row[:2] for row in rows] == sorted(
        (member, counts.total()) for member, counts in bookings.items()
    )

    counts = pd.DataFrame([bookings[row[0]] for row in rows], dtype=float).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    cluster_ids = pd.Series([row[2] for row in rows])
    centroids = pd.DataFrame(
        [profiles[cluster_ids == cluster_id].mean() for cluster_id in cluster_ids]
    )
    squared_distances = ((profiles - centroids) ** 2).sum(axis=1)
    assert [row[3] for row in rows] == pytest.approx(
        list(np.sqrt(squared_distances)), abs=1e-9
    )
    assert set(cluster_ids) <= set(range(8))
    assert (
        squared_distances.sum() <= 0.5 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    sizes_df = (
        StoredTable(spark, f"{outputs}/{tables}/member_clusters")
        .read()
        .select("cluster_id", "n_members")
    )
    assert dict(tuples(sizes_df)) == Counter(cluster_ids)


@pytest.mark.parametrize(
    "name, n_key_columns",
    [
        ("predict_member_lapse", 1),
        ("predict_no_shows", 1),
        ("forecast_member_revenue", 1),
        ("forecast_class_demand", 2),
        ("recommend_classes", 3),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(result, name, n_key_columns):
    def get_predictions(dataset: str) -> dict:
        return {
            row[:n_key_columns]: row[n_key_columns] for row in result(name, dataset)
        }

    original = get_predictions("awkward")
    perturbed = get_predictions("other_future")
    assert original
    assert {key: perturbed[key] for key in original} == pytest.approx(original)


@parametrize_datasets
def test_every_staff_day_is_ranked(result, folders, tables):
    events = {
        row["event_id"]: row for row in read_table(folders[tables], "audit_events")
    }.values()
    event_counts = Counter(
        (row["principal_id"], row["ts"].date())
        for row in events
        if row["principal_id"] is not None
    )
    rows = sorted(result("score_staff_anomalies", tables), key=lambda row: row[-1])
    assert {row[:2]: row[3] for row in rows} == event_counts
    assert [row[-1] for row in rows] == list(range(1, len(event_counts) + 1))
    assert [row[-2] for row in rows] == sorted((row[-2] for row in rows), reverse=True)


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tmp_path):
    # Synthetic audit events: ten principals over twenty days, with four anomalous principal-days in total.
    injected_anomalies = {
        (1, 5): "hours",
        (2, 9): "machines",
        (3, 12): "actions",
        (4, 15): "volume",
    }
    events = []
    for principal in range(10):
        for day in range(1, 21):
            anomaly = injected_anomalies.get((principal, day))
            for n in range(400 if anomaly == "volume" else 12 + (principal + day) % 7):
                events.append(
                    dict(
                        event_id=len(events),
                        ts=utc(f"2025-01-{day:02}")
                        + timedelta(hours=3 if anomaly == "hours" else 9 + n % 8),
                        principal_id=principal,
                        role_name="reception",
                        action=(
                            "DELETE"
                            if anomaly == "actions"
                            else ("SELECT", "UPDATE")[n % 2]
                        ),
                        table_name="payments",
                        succeeded=True,
                        client_host=(
                            "elsewhere"
                            if anomaly == "machines"
                            else f"desk-{principal}"
                        ),
                    )
                )
    data_dir = write_tables(tmp_path, audit_events=events)
    top_anomalies = records(
        score_staff_anomalies(spark, data_dir).where("anomaly_rank <= 4")
    )
    assert {
        (row["principal_id"], row["day"].day): row["main_reason"]
        for row in top_anomalies
    } == injected_anomalies


def test_training_data_is_split_into_bounded_partitions(spark, out, monkeypatch):
    session = prepare(spark.newSession())
    estimator = build_classifier().setMaxIter(1)
    partition_sizes = []
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    parallelism = session.sparkContext.defaultParallelism
    original_fit = estimator.fit

    def record_sizes_and_fit(training_df):
        partition_sizes.extend(
            n for _, n in tuples(training_df.groupBy(F.spark_partition_id()).count())
        )
        return original_fit(training_df)

    monkeypatch.setattr(estimator, "fit", record_sizes_and_fit)
    examples_df = session.range(
        4000 * parallelism, numPartitions=2 * parallelism
    ).select(
        F.sin("id").alias("number"),
        (F.col("id") % 5).cast("string").alias("kind"),
        (F.col("id") % 2).alias(LABEL),
    )
    train_and_save(estimator, examples_df, Features(["number"], ["kind"]), out)
    assert (
        sum(partition_sizes) == 4000 * parallelism + 2 and max(partition_sizes) < 2000
    )


def test_training_task_input_stays_bounded_with_large_advisory_partition_size(
    spark, out, monkeypatch
):
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    monkeypatch.setattr("clubstats.learning.models.MAX_PART_ROWS", 2000, raising=False)

    def measure_max_bytes_read(n_examples: int) -> int:
        examples_df = session.range(n_examples, numPartitions=8).select(
            F.sin("id").alias("number"),
            F.lit("a").alias("kind"),
            (F.col("id") % 2).alias(LABEL),
        )
        features = Features(["number"], ["kind"])
        estimator = build_classifier().setMaxIter(1)
        task_metrics = collect_task_metrics(
            session, lambda: train_and_save(estimator, examples_df, features, out)
        )
        return max(task["Input Metrics"]["Bytes Read"] for task in task_metrics)

    assert measure_max_bytes_read(39_000) < 1.5 * measure_max_bytes_read(7_800)
