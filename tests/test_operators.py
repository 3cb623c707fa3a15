"""Test the generic operators against plain Python references, including skewed groups split into slices."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clubstats.booking.jobs import allocate_seats, repair_timetable
from clubstats.operators import admission, intervals, ordered, sieve
from clubstats.operators.as_of import as_of_join
from clubstats.operators.baskets import find_frequent_itemsets
from clubstats.operators.changes import apply_changes, apply_edits
from clubstats.operators.graphs import connected_components, page_rank
from clubstats.operators.skew import MAX_GROUP_ROWS_CONF, find_hot_keys
from clubstats.session import prepare
from clubstats.sources.database import Database, payment_changes
from tests.support.expected import assert_matches_reference
from tests.support.tables import assert_same_rows, frame, tuples, utc, write_tables


def make_long_df(spark, columns: str, rows):
    schema = pa.schema({name: pa.int64() for name in columns.split()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def timestamp_at_minute(n: int):
    return utc("2024-01-01") + timedelta(minutes=n)


@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, None, 2]), st.none() | st.integers(-9, 9)),
        min_size=40,
        max_size=80,
    )
)
def test_running_values_match_reference_across_slices(slicing_spark, pairs):
    rows = [(key, index, value) for index, (key, value) in enumerate(pairs)]
    expected = []
    for _, group in groupby(tuples(rows), key=lambda row: row[0]):
        group = list(group)
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            preceding, following = (
                [v for v in window if v is not None]
                for window in (values[: i + 1], values[i:])
            )
            expected.append(
                (
                    *row,
                    i + 1,
                    sum(preceding),
                    max((v for v in values[:i] if v is not None), default=None),
                    [None, *preceding][-1],
                    [*following, None][0],
                    [None, *values][i],
                    [*values, None][i + 1],
                )
            )
    groups = ordered.group_and_sort(
        make_long_df(slicing_spark, "key place value", rows), ["key"], ["place"]
    )
    result = groups.with_running(
        position=ordered.position(),
        total=ordered.total("value"),
        highest_before=ordered.max_before("value"),
        last_known=ordered.forward_fill("value"),
        next_known=ordered.backward_fill("value"),
        previous=ordered.lag_value("value"),
        following=ordered.lead_value("value"),
    )
    assert groups.has_cuts
    assert_same_rows(result.rows, expected)


def test_hot_key_is_detected_and_split_into_slices(spark):
    df = spark.range(900_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    hot_keys = find_hot_keys(df, ["key"], ["id"])
    assert tuples(hot_keys.keys) == [(-1,)]
    assert hot_keys.n_rows == pytest.approx(300_000, rel=0.2)
    slice_counts = (
        ordered.group_and_sort(df, ["key"], ["id"])
        .sliced_rows.groupBy("key", ordered.SLICE_COLUMN)
        .count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 50_000
    assert find_hot_keys(df.where("key >= 0"), ["key"], ["id"]) is None


def test_sliced_plan_scans_source_twice(slicing_spark):
    rows_read = slicing_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = make_long_df(slicing_spark, "key place", [(min(n, 50), n) for n in range(100)])
    groups = ordered.group_and_sort(
        df.mapInArrow(count_rows, df.schema), ["key"], ["place"]
    )
    assert (
        groups.with_running(n=ordered.position()).rows.agg(F.max("n")).first()[0] == 50
    )
    assert groups.has_cuts and rows_read.value == 200


@pytest.mark.parametrize("strict, at_ten", [(False, (10, 20)), (True, (None, 10))])
def test_as_of_join_matches_previous_and_next_rows(spark, strict, at_ten):
    left = make_long_df(
        spark,
        "id key at",
        [(1, 1, 9), (2, 1, 10), (3, 1, 25), (4, 2, 10), (5, None, 10)],
    )
    right = make_long_df(spark, "key at", [(1, 10), (1, 20), (None, 5)])
    joined = as_of_join(
        left, right, ["key"], "at", "id", strict, look_ahead=True
    ).select("id", "before.at", "after.at")
    assert tuples(joined.toDF("id", "before", "after")) == [
        (1, None, 10),
        (2, *at_ten),
        (3, 20, None),
        (4, None, None),
        (5, None, None),
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.sampled_from([2, -1, 0, 1, 3, 10**9])),
        min_size=15,
        max_size=30,
    )
)
def test_overlapping_pairs_and_blocks_match_brute_force(
    slicing_spark, pool, monkeypatch, spans
):
    monkeypatch.setattr("clubstats.operators.skew.EXPANSION_BLOCK", 3)
    rows = [
        (n, 1, timestamp_at_minute(start), timestamp_at_minute(start + length))
        for n, (start, length) in enumerate(spans)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if max(a[2], b[2]) < min(a[3], b[3])
    ]
    sessions = frame(
        slicing_spark, "schedules", "schedule_id space_id starts_at ends_at", rows
    )

    def run_operator(operator, columns: list[str]) -> list[tuple]:
        return tuples(operator(sessions, ["space_id"], "schedule_id").select(columns))

    pairs_future = pool.submit(
        run_operator, intervals.overlapping_pairs, ["id_a", "id_b"]
    )
    blocks = run_operator(intervals.crowded_blocks, ["block", "schedule_id", "whole"])
    assert pairs_future.result() == expected
    block_pairs = (
        pair
        for _, group in groupby(blocks, key=lambda row: row[0])
        for pair in combinations(group, 2)
    )
    assert {(a[1], b[1]) for a, b in block_pairs if a[2] or b[2]} == set(expected)


def test_identical_intervals_avoid_quadratic_output(spark):
    rows = [(n, 1, timestamp_at_minute(0), timestamp_at_minute(60)) for n in range(500)]
    sessions = frame(spark, "schedules", "schedule_id space_id starts_at ends_at", rows)
    assert (
        intervals.crowded_blocks(sessions, ["space_id"], "schedule_id").count() == 500
    )


def test_block_rows_scale_near_linearly_with_staggered_sessions(spark, tmp_path):
    def write_daily_schedule(n_sessions: int) -> str:
        starts = random.Random(1).sample(
            [1440 * n / n_sessions for n in range(n_sessions)], n_sessions
        )
        schedules = [
            dict(
                schedule_id=n,
                space_id=1,
                starts_at=timestamp_at_minute(start),
                ends_at=timestamp_at_minute(start + 60),
            )
            for n, start in enumerate(starts)
        ]
        return write_tables(tmp_path / str(n_sessions), schedules=schedules)

    small_dir = write_daily_schedule(2000)
    large_dir = write_daily_schedule(4000)
    row_counts = [
        intervals.crowded_blocks(
            Database(spark, data_dir)["schedules"], ["space_id"], "schedule_id"
        ).count()
        for data_dir in (small_dir, large_dir)
    ]
    assert row_counts[1] < 2.4 * row_counts[0] < 80_000
    assert_matches_reference(
        "repair_timetable", repair_timetable(spark, small_dir).toArrow(), small_dir
    )


def test_independent_concurrent_conflict_chains_resolve_in_one_pass(spark, tmp_path):
    session = prepare(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS_CONF, "1000")
    schedules = [
        dict(
            schedule_id=100 * room + n,
            space_id=room,
            starts_at=timestamp_at_minute(n),
            ends_at=timestamp_at_minute(n + 2),
        )
        for room in range(1000)
        for n in range(40)
    ]
    data_dir = write_tables(tmp_path, schedules=schedules)
    with mock.patch.object(
        admission, "_after_admitting", wraps=admission._after_admitting
    ) as admission_spy:
        assert_matches_reference(
            "repair_timetable", repair_timetable(session, data_dir).toArrow(), data_dir
        )
    assert admission_spy.call_count == 3


@pytest.mark.parametrize("session, length", [("spark", 3000), ("slicing_spark", 14)])
def test_sequentially_dependent_conflicts_match_reference(
    request, pool, tmp_path, session, length
):
    data_dir = write_tables(
        tmp_path,
        schedules=[
            dict(
                schedule_id=n,
                space_id=1,
                starts_at=timestamp_at_minute(n),
                ends_at=timestamp_at_minute(n + 2),
            )
            for n in range(length)
        ],
        enrollments=[
            dict(enrollment_id=n, member_id=1, schedule_id=n) for n in range(length)
        ],
    )
    spark = request.getfixturevalue(session)
    jobs = [repair_timetable, allocate_seats]
    for job, result in zip(
        jobs, pool.map(lambda job: job(spark, data_dir).toArrow(), jobs)
    ):
        assert_matches_reference(job.__name__, result, data_dir)


def test_connected_components_handles_stars_and_long_or_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(-500, 500), 900)
    chains = [nodes[:400], nodes[400:403], range(1000, 21_000)]
    star = nodes[403:]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (star[0], node) for node in star
    ]
    expected = [
        (node, root)
        for root, *others in map(sorted, (*chains, star))
        for node in others
    ]
    assert_same_rows(connected_components(make_long_df(spark, "a b", edges)), expected)


def test_page_rank_converges_to_fixed_point_on_large_graph(spark):
    n_nodes = 1500
    nodes = make_long_df(spark, "node", [(n,) for n in range(n_nodes)])
    edges = make_long_df(
        spark, "source target weight", [(n, 0, n) for n in range(1, n_nodes)]
    )
    leaf_rank = 1 / (n_nodes + 0.85 * (n_nodes - 1))
    assert_same_rows(
        page_rank(nodes, edges),
        enumerate([1 - (n_nodes - 1) * leaf_rank, *[leaf_rank] * (n_nodes - 1)]),
    )


@pytest.mark.parametrize("max_cells", [10**6, 20])
def test_frequent_itemsets_are_independent_of_chunk_size(spark, max_cells):
    rng = random.Random(5)
    baskets = [rng.sample(range(-2, 7), rng.randint(1, 7)) for _ in range(60)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    actual = find_frequent_itemsets(
        spark.createDataFrame(pa.table({"items": baskets})),
        9,
        max_size=3,
        max_cells=max_cells,
    )
    assert_same_rows(
        actual, [(list(itemset), n) for itemset, n in counts.items() if n >= 9]
    )


def test_apply_changes_is_idempotent(spark, awkward_dir):
    db = Database(spark, awkward_dir)
    changes = payment_changes(db["change_log"])
    merged_df = apply_changes(db["payments"], changes, "payment_id")
    assert_same_rows(apply_changes(merged_df, changes, "payment_id"), merged_df)


def test_apply_edits_is_idempotent_and_independent_of_batching(spark, awkward_dir):
    db = Database(spark, awkward_dir)
    members, edits = db["members"], db["member_edits"]
    expected_df = apply_edits(members, edits, "member_id")
    partial_df = apply_edits(members, edits.where("seq < 90"), "member_id")
    assert_same_rows(
        apply_edits(partial_df, edits.where("seq >= 90"), "member_id"), expected_df
    )
    assert_same_rows(apply_edits(expected_df, edits, "member_id"), expected_df)


@pytest.mark.parametrize("n_blocks, most_passing", [(sieve.MAX_BLOCKS, 210), (1, 2002)])
def test_key_filter_preserves_rows_without_false_negatives_even_when_saturated(
    spark, n_blocks, most_passing
):
    rows = [(key,) for key in [None, *range(-500, 500)]] * 2
    lookup_keys = [(key,) for key in range(-500, 500, 10)]
    keys_df = make_long_df(spark, "key", lookup_keys).select(F.col("key").cast("int"))
    with mock.patch.object(sieve, "MAX_BLOCKS", n_blocks):
        candidates, unmatched = map(
            tuples,
            sieve.split_by_candidate_keys(
                make_long_df(spark, "key", rows), keys_df, "key"
            ),
        )
    assert_same_rows(candidates + unmatched, rows)
    assert set(lookup_keys).isdisjoint(unmatched) and len(candidates) <= most_passing
