"""Tests for sharding with virtual slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from clubstats.llm import jobs
from clubstats.llm.sharding import ShardSet, assign_by_shard_map, rebalance_slots
from tests.llm.support import (
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, records, tuples

pytestmark = pytest.mark.usefixtures("native_only")


def _compute_shard_sizes(shards, sizes) -> list[int]:
    shard_sizes = Counter()
    for shard, size in zip(shards, sizes):
        shard_sizes[shard] += size
    return [shard_sizes[shard] for shard in range(max(shard_sizes) + 1)]


@pytest.mark.parametrize(
    ("n_shards", "most_moved"), [(8, 0.001), (9, 0.112), (16, 0.501), (7, 0.126)]
)
def test_rebalance_equalizes_shards_with_minimal_data_movement(n_shards, most_moved):
    rng = random.Random(1)
    slot_bytes = [
        int(rng.lognormvariate(6, 1.5)) * (slot % 9 > 0) for slot in range(4096)
    ]
    before = rebalance_slots([None] * 4096, slot_bytes, 8)
    after = rebalance_slots(before, slot_bytes, n_shards)
    shard_sizes = _compute_shard_sizes(after, slot_bytes)
    assert len(shard_sizes) == n_shards and max(shard_sizes) < 1.002 * min(shard_sizes)
    assert sum(
        size for size, old, new in zip(slot_bytes, before, after) if old != new
    ) <= most_moved * sum(slot_bytes)


def test_duplicates_are_colocated_unless_they_cause_skew(spark, out):
    rows = [(n, generate_text(n % 700, 20 + n % 700 // 10)) for n in range(2000)]
    rows += [(n, generate_text(-1, 60) + "!") for n in range(2000, 3000)]
    written = records(ShardSet(spark, out).write(documents(spark, rows), 8).read())
    shard_sizes = _compute_shard_sizes(
        (row["shard"] for row in written), (len(row["text"]) + 1 for row in written)
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.02 * min(shard_sizes)
    shards_by_text = defaultdict(set)
    for row in written:
        shards_by_text[row["text"]].add(row["shard"])
    assert Counter(map(len, shards_by_text.values())) == {1: 700, 8: 1}


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_sharded_evenly_and_deterministically(
    spark, out, doc_id
):
    rows = [(n, generate_text(n, 30)) for n in range(2000)] + [
        (doc_id, generate_text(7, 30))
    ] * 1000
    docs = with_conflicting_columns(documents(spark, rows), "_number _order count")
    written = ShardSet(spark, f"{out}/first").write(docs, 8).read()
    assert_same_rows(written.drop("shard", "position"), docs)
    assignments = tuples(written.select("shard", "position", "text"))
    shard_sizes = _compute_shard_sizes(
        (shard for shard, _, _ in assignments),
        (len(text) + 1 for _, _, text in assignments),
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.02 * min(shard_sizes)
    counts = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, position) for shard in range(8) for position in range(counts[shard])
    ]
    assert_same_rows(
        ShardSet(spark, f"{out}/second").write(docs.repartition(5), 8).read(), written
    )


def test_shard_maps_are_versioned_and_adding_a_shard_moves_few_rows(spark, out):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(3000)])
    first_map = ShardSet(spark, out).rebalance(docs, 8)
    second_map = ShardSet(spark, out, n_slots=64).rebalance(docs.repartition(5), 9)
    assert ShardSet(spark, out).maps() == [first_map, second_map] and (
        first_map.number,
        second_map.number,
    ) == (1, 2)
    before, after = (
        tuples(assign_by_shard_map(docs, shard_map).select("doc_id", "shard"))
        for shard_map in (first_map, second_map)
    )
    assert 300 < sum(old != new for old, new in zip(before, after)) < 370
    with pytest.raises(ValueError):
        ShardSet(spark, out).rebalance(docs, 0)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_are_written_once_with_contiguous_positions(spark, tmp_path, rows):
    result = jobs.shard_documents(
        spark, write_data_dir(tmp_path, documents=make_document_table(rows))
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assignments = tuples(result.select("shard", "slot"))
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]


def test_write_preserves_extra_columns(spark, out):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()[:6]),
        "shard position count text_id row_hash",
    )
    written = ShardSet(spark, out).write(docs, 2).read()
    assert_same_rows(written.drop("shard", "position"), docs.drop("shard", "position"))
    assert dict(written.dtypes)["position"] == "bigint"
