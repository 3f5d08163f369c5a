"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from lapsewise.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    with_contamination,
)
from lapsewise.session import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_nested_row_counts,
)

BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:15]).upper()),
    *[(3, "Short, item!")] * 2,
    (4, "Été"),
    (5, None),
    (6, " ?! "),
    (None, generate_text(2, 12)),
    (7, "ha " * 11),
]
ROWS = [
    (
        1,
        f"{generate_text(3, 40)} {', '.join(BENCHMARK_WORDS[:16])}. {generate_text(4, 9)} {'-'.join(BENCHMARK_WORDS[20:])}",
    ),
    (2, " ".join(BENCHMARK_WORDS[:9] + BENCHMARK_WORDS[10:19])),
    (3, " ".join(reversed(BENCHMARK_WORDS))),
    (4, "a SHORT_item and short items"),
    (5, "été short"),
    (6, generate_text(2, 12)),
    (7, "ha " * 9),
    *[(8, "ha " * 25)] * 2,
    (8, "clean"),
    (None, "short item"),
    *make_edge_case_rows(),
]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def contains(window, passage, rule):
    width = min(rule.shingle_words, len(passage))
    offsets = range(len(passage) - width + 1)
    match_count = sum(
        any(
            window[start : start + width] == passage[offset : offset + width]
            for start in range(max(offset - rule.slack, 0), offset + rule.slack + 1)
        )
        for offset in offsets
    )
    return match_count >= math.ceil(Fraction(str(rule.threshold)) * len(offsets))


def compute_expected_contamination(rows, items, length, match_fn):
    results = Counter()
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
            for passage_start in range(max(len(item) - length + 1, 1) if item else 0):
                passage = item[passage_start : passage_start + length]
                for start in range(max(len(words) - len(passage), 0) + 1):
                    if match_fn(window := words[start : start + len(passage)], passage):
                        matched_positions.update(range(start, start + len(window)))
                        item_ids |= set() if item_id is None else {str(item_id)}
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(item_ids)),
            bool(matched_positions),
        ] += 1
    return results


def run_contamination_check(spark, rows, items, rule):
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    result_df = with_contamination(make_documents_df(spark, rows), benchmark_df, rule)
    return collect_nested_row_counts(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def test_finds_all_exact_matches_without_false_positives(any_spark):
    expected = compute_expected_contamination(ROWS, BENCHMARK_ITEMS, 10, list.__eq__)
    assert (1, 75, 26, ("10", "2"), True) in expected and (
        6,
        12,
        12,
        (),
        True,
    ) in expected
    assert (
        run_contamination_check(any_spark, ROWS, BENCHMARK_ITEMS, MatchRule())
        == expected
    )


@pytest.mark.parametrize(
    "rule", [MatchRule(8, 2, 0.7, 1), MatchRule(1000, 1, 0.8, 0)], ids=str
)
def test_filters_preserve_all_partial_containment_matches(spark, rule):
    rng = random.Random(5)
    items = [(n, generate_text(n, rng.randrange(5, 14), 4)) for n in range(6)]
    rows = [(n, generate_text(100 + n, rng.randrange(40), 4)) for n in range(50)]
    rows += [(50 + n, text.rsplit(" ", 1)[0]) for n, text in items]
    expected = compute_expected_contamination(
        rows, items, rule.passage_words, lambda a, b: contains(a, b, rule)
    )
    assert 5 < sum(result[-1] for result in expected) < len(rows)
    assert run_contamination_check(spark, rows, items, rule) == expected


def test_empty_benchmark_produces_no_matches(spark):
    assert run_contamination_check(
        spark, ROWS[:3], [], MatchRule()
    ) == compute_expected_contamination(ROWS[:3], [], 10, None)


def test_drops_only_contaminated_rows(spark):
    benchmark_df = create_small_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    expected_results = [
        compute_expected_contamination(
            [row], BENCHMARK_ITEMS, 10, list.__eq__
        ).popitem()[0]
        for row in ROWS
    ]
    clean_rows = [
        row[:2]
        for row, (*_, contaminated) in zip(ROWS, expected_results)
        if not contaminated
    ]
    decontaminated_df = drop_contaminated(make_documents_df(spark, ROWS), benchmark_df)
    assert collect_nested_row_counts(decontaminated_df, "doc_id", "text") == Counter(
        clean_rows
    )
