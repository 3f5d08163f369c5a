"""Test Pfair source mixing against a sequential reference scheduler and the Pfair lag bound."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewise.llm.mixing import select_mixed_records, mix_sources, tempered_weights
from lapsewise.llm.pfair import Lanes, schedule
from lapsewise.llm.records import measure, with_running_total
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_nested_row_counts,
)

ROWS = [
    (n, generate_text(n, 5 + n % 40), "en", ["a", "a", "b", "c", None][n % 5])
    for n in range(300)
]


def compute_expected_schedule(weights, num_turns):
    """Return the source for each turn, choosing the released block with the earliest deadline."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts, order = Counter(), []
    for turn in range(num_turns):
        released = [
            s for s in shares if math.floor(block_counts[s] / shares[s]) <= turn
        ]
        order.append(
            min(released, key=lambda s: math.ceil((block_counts[s] + 1) / shares[s]))
        )
        block_counts[order[-1]] += 1
    return order


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_source_lag_stays_below_one_block(quotas):
    block_counts = Counter()
    for turn, (_, source, block, _) in enumerate(
        Lanes(quotas).order(range(2 * sum(quotas)))
    ):
        assert block == block_counts[source]
        block_counts[source] += 1
        for lane, quota in enumerate(quotas):
            assert abs(block_counts[lane] * sum(quotas) - (turn + 1) * quota) < sum(
                quotas
            )


@given(
    st.lists(st.integers(1, 3) | st.integers(1, 200), min_size=1), st.integers(1, 600)
)
def test_schedule_can_resume_from_any_turn(quotas, start):
    lanes = Lanes(quotas)
    resumed = lanes.order(range(start, start + 200), lanes.rooms(range(start)))
    assert list(resumed) == list(lanes.order(range(start + 200)))[start:]


def test_chunks_shorter_than_source_period_match_sequential_schedule(
    spark, monkeypatch
):
    monkeypatch.setattr("lapsewise.llm.pfair.STRETCH_TURNS", 7)
    quotas = [1, 2, 3, 3, 5, 61, 140]
    turns = schedule(spark, Lanes(quotas), 500).orderBy("turn").collect()
    assert [row.lane for row in turns] == compute_expected_schedule(
        dict(enumerate(quotas)), 500
    )


def test_schedules_blocks_by_earliest_deadline_until_a_source_is_exhausted(any_spark):
    weights = {None: 2, "a": 7, "b": 1, "c": 3}
    records_df = measure(make_documents_df(any_spark, ROWS))
    segments = mix_sources(
        records_df, {**weights, "absent": 5}, block_size=100
    ).collect()
    source_by_turn = {segment.turn: segment.source for segment in segments}
    *expected, exhausted_source = compute_expected_schedule(
        weights, len(source_by_turn) + 1
    )
    assert source_by_turn == dict(enumerate(expected))
    assert {s.doc_id for s in segments if s.source == exhausted_source} == {
        r[0] for r in ROWS if r[3] == exhausted_source
    }
    assert all(
        segment.release <= segment.turn < segment.deadline for segment in segments
    )

    block_sizes = defaultdict(int)
    doc_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: (segment.turn, segment.offset)):
        assert (segment.offset, segment.start) == (
            block_sizes[segment.turn],
            doc_offsets[segment.doc_id],
        )
        block_sizes[segment.turn] += segment.stop - segment.start
        doc_offsets[segment.doc_id] = segment.stop
    assert sum(size != 100 for size in block_sizes.values()) <= len(weights)


def test_repeats_small_source_and_excludes_unweighted_sources(spark):
    mixed_df = mix_sources(
        measure(make_documents_df(spark, ROWS)),
        {"a": 0.25, "b": 0.75, "c": 0},
        64,
        max_epochs=3,
    )
    selected_counts = collect_nested_row_counts(
        mixed_df.filter("start = 0"), "source", "epoch"
    )
    assert [selected_counts["b", epoch] for epoch in range(3)] == [60, 60, 60]
    assert {key for key in selected_counts if key[0] != "b"} == {("a", 0)}


def test_long_mix_respects_weights_with_no_short_period(spark):
    weights = {"a": math.pi, "b": math.e, "rare": 0.00007}
    rows = [(n, "x" * 150_000, "en", source) for n, source in enumerate(weights)]
    mixed_df = mix_sources(
        measure(make_documents_df(spark, rows)).drop("text"), weights, block_size=1
    )
    block_counts = dict(mixed_df.groupBy("source").count().collect())
    assert sum(block_counts.values()) > 250_000
    for source, weight in weights.items():
        assert (
            abs(
                block_counts[source]
                - sum(block_counts.values()) * weight / sum(weights.values())
            )
            < 1
        )


def test_tiny_source_is_included_without_ending_mix_early(spark):
    rows = [(n, "x" * 2000, "en", "ab"[n % 2]) for n in range(100)] + [
        (100, "", "en", "rare")
    ]
    mixed_df = mix_sources(
        measure(make_documents_df(spark, rows)).drop("text"), block_size=1
    )
    block_counts = dict(mixed_df.groupBy("source").count().collect())
    assert block_counts == tempered_weights({"a": 100_050, "b": 100_050, "rare": 1})


def test_selects_records_that_start_within_the_mix(spark):
    records_df = measure(make_documents_df(spark, ROWS))
    mix_args = ({"a": 1, "b": 3, None: 1}, 64, 2)
    first_segments_df = mix_sources(records_df, *mix_args).filter("start = 0")
    assert collect_nested_row_counts(
        select_mixed_records(records_df, *mix_args)
    ) == collect_nested_row_counts(first_segments_df, *records_df.columns)


def test_default_weights_downsample_only_large_sources(spark):
    small_sources = {"b": 20, "c": 10, "d": 9, None: 1}
    assert tempered_weights({"hot": 160, **small_sources}) == {
        "hot": 80,
        **small_sources,
    }
    rows = ROWS + make_edge_case_rows()
    mixed_df = mix_sources(measure(make_documents_df(spark, rows)), block_size=256)
    selected_counts = collect_nested_row_counts(mixed_df.filter("start = 0"), "source")
    input_counts = Counter(row[3:] for row in rows)
    assert selected_counts.pop(("web",)) <= input_counts.pop(("web",))
    assert selected_counts == input_counts


def test_heavily_duplicated_rows_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr("lapsewise.llm.records.FLOOD_ROWS", 100)
    skewed_df = spark.range(900, numPartitions=5).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id"
    )
    records_df = measure(skewed_df.selectExpr("*", "'' AS text", "1 AS lane"))
    keys_df = records_df.select("lane", "record_hash").repartition(2)
    numbered = with_running_total(
        records_df, keys_df, "lane", F.lit(1), "number"
    ).collect()
    assert sorted(row.number for row in numbered) == list(range(900))
    assert {row.doc_id for row in numbered if row.number >= 600} == {-1}


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="finite and not negative"):
        mix_sources(measure(make_documents_df(spark, ROWS[:3])), {"a": weight})
