"""Tests for shard balance, contiguous positions and minimal data movement on rebalance."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewise.llm.records import measure
from lapsewise.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

DUPLICATE_TEXT = generate_text(0, 50)
ROWS = [
    (n, generate_text(n, n % 90) if n % 3 else DUPLICATE_TEXT) for n in range(8000)
] + make_edge_case_rows()


def compute_shard_sizes(slot_map, slot_sizes, num_shards):
    return [
        sum(size for size, owner in zip(slot_sizes, slot_map) if owner == shard)
        for shard in range(num_shards)
    ]


def test_assigns_every_row_a_position_in_size_balanced_shards(spark, cramped_spark):
    assigned, reassigned = (
        assign_shards(measure(make_documents_df(session, rows)), 8)
        .drop("text")
        .collect()
        for session, rows in ((spark, ROWS), (cramped_spark, ROWS[::-1]))
    )
    assert Counter(assigned) == Counter(reassigned)
    expected_sizes = Counter((row[0], len((row[1] or "").encode()) + 1) for row in ROWS)
    assert Counter((row.doc_id, row.size) for row in assigned) == expected_sizes
    positions_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assigned:
        positions_by_shard[row.shard].append(row.position)
        shard_sizes[row.shard] += row.size
    assert sorted(positions_by_shard) == list(range(8))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert max(shard_sizes.values()) <= 1.001 * min(shard_sizes.values())


def test_creates_new_slot_map_version_only_when_needed(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    records_df = measure(make_documents_df(spark, ROWS[:8000]))
    initial_shards = dict(
        assign_shards(records_df, 8, store).select("doc_id", "shard").collect()
    )
    assign_shards(records_df, 8, store)
    assert store.versions() == [1]

    (tmp_path / "version=2").mkdir()
    resharded_rows = assign_shards(records_df, 9, store).collect()
    assert store.versions() == [1, 3]
    moved_rows = [
        row for row in resharded_rows if row.shard != initial_shards[row.doc_id]
    ]
    assert {(row.shard, row.map_version) for row in moved_rows} == {(8, 3)}
    moved_bytes = sum(row.size for row in moved_rows)
    assert moved_bytes == sum(move.bytes for move in store.moves(1, 3).collect())
    assert moved_bytes == pytest.approx(
        sum(row.size for row in resharded_rows) / 9, rel=0.02
    )
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(records_df, 9, store, slots=1024)


def test_colocates_duplicate_texts_unless_they_exceed_shard_capacity(spark, tmp_path):
    rows = [
        (n, generate_text(n % 900, 50) if n % 3 else "copy " * 50) for n in range(6000)
    ]
    rows += [(-n, "fits " * 50) for n in range(1, 500)] + [(7000, None), (7001, None)]
    store = SlotMapStore(spark, str(tmp_path))
    records_df = measure(make_documents_df(spark, rows))
    assigned = assign_shards(records_df, 8, store, group="text").collect()
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in assigned:
        shards_by_text[row.text].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert len(assigned) == len(rows) and len(shard_sizes) == 8
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "copy " * 50
    ]
    assert max(shard_sizes.values()) <= 1.01 * min(shard_sizes.values())

    assert Counter(
        assign_shards(records_df, 8, store, group="text").collect()
    ) == Counter(assigned)
    assert store.versions() == [1] and len(store.spread(1)) == 1
    downscaled_df = assign_shards(records_df, 2, store, group="text").select(
        "doc_id", "virtual_slot"
    )
    assert dict(downscaled_df.collect()) == {
        row.doc_id: row.virtual_slot for row in assigned
    }


def test_splits_only_last_group_when_groups_fit_individually_but_not_together(spark):
    rows = [(n, "some text", "en", "abc"[n % 3]) for n in range(900)]
    assigned = assign_shards(
        measure(make_documents_df(spark, rows)), 2, group="source"
    ).collect()
    row_counts = Counter((row.source, row.shard) for row in assigned)
    assert sorted(row_counts.values()) == [150, 150, 300, 300]


@given(
    st.lists(st.integers(0, 1000), min_size=8, max_size=80),
    st.integers(1, 8),
    st.integers(),
)
def test_rebalanced_shard_sizes_differ_by_at_most_one_slot(
    slot_sizes, num_shards, seed
):
    previous_map = random.Random(seed).choices([None, *range(10)], k=len(slot_sizes))
    slot_map = rebalance(previous_map, slot_sizes, num_shards, 0)
    shard_sizes = compute_shard_sizes(slot_map, slot_sizes, num_shards)
    assert sum(shard_sizes) == sum(slot_sizes) and max(shard_sizes) - min(
        shard_sizes
    ) <= max(slot_sizes)
    assert rebalance(slot_map, slot_sizes, num_shards, 0) == slot_map


def test_written_shards_contain_every_text_in_position_order(spark, tmp_path):
    write_shards(
        assign_shards(measure(make_documents_df(spark, ROWS[-60:])), 2),
        str(tmp_path / "out"),
    )
    text_counts = Counter()
    for shard in range(2):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["position"] for row in rows] == list(range(len(rows)))
        text_counts.update(row["text"] for row in rows)
    assert text_counts == Counter(row[1] for row in ROWS[-60:])
