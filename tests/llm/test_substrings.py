"""Tests for anchor-based substring deduplication against a brute-force window comparison."""

import random
from collections import Counter

import pytest

from lapsewise.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorLayout,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_nested_row_counts,
)


def compute_brute_force_results(rows, window_size):
    tokenized_docs = [(row[0], (row[1] or "").encode().split()) for row in rows]
    windows = [
        [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
            if doc_id is not None
        ]
        for doc_id, words in tokenized_docs
    ]
    min_id_by_window = {}
    for (doc_id, _), doc_windows in zip(tokenized_docs, windows):
        for window in doc_windows:
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = Counter()
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        duplicate_starts = [
            i
            for i, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), kept_text.decode()] += 1
    return results


def assert_matches_brute_force(spark, rows, window_size):
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window_size)
    actual = collect_nested_row_counts(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert actual == compute_brute_force_results(rows, window_size)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_only_a_fifth_of_the_positions_are_anchors():
    assert len(AnchorLayout(50).anchors(31_000)) == pytest.approx(6000, abs=6)


def test_detects_single_window_duplicate_at_every_offset_pair(spark):
    rows = []
    for pair_index in range(31 * 31):
        passage = generate_text(pair_index, 50)
        for copy_index, offset in enumerate(divmod(pair_index, 31)):
            rows.append(
                (
                    2 * pair_index + copy_index,
                    f"x{copy_index} " * offset
                    + passage
                    + f" y{copy_index}" * copy_index,
                )
            )
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_nested_row_counts(result_df, "doc_id", "removed_spans") == Counter(
        (n, ((n // 2 % 31, n // 2 % 31 + 50),) if n % 2 else ()) for n, _ in rows
    )


def test_duplicates_edits_and_edge_cases_match_brute_force(any_spark):
    shared_text = generate_text(1, 120)
    words = generate_text(2, 400).split()
    rows = [
        (
            100 - n,
            f"{generate_text(10 + n, n)}\n{shared_text}\t{generate_text(50 + n, 7)}",
        )
        for n in range(25)
    ]
    rows += [
        (200 + n, " ".join([*words[: 37 * n], "x", *words[37 * n + 1 :]]))
        for n in range(9)
    ]
    rows += [
        (300, generate_text(3, 49)),
        (301, generate_text(3, 49)),
        (302, f"{generate_text(4, 60)} " * 2),
    ]
    rows += [
        (303, "la " * 300),
        (304, "la " * 50),
        (305, shared_text.upper()),
        (None, shared_text),
    ]
    rows += [
        (310, "la " * 70),
        *((330 - n, f"x{n} " + "ping pong " * (40 + n)) for n in range(16)),
    ]
    rows += [
        (9005, generate_text(92, 70)),
        (9006, generate_text(91, 60)),
        *[(400, shared_text)] * 9,
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(any_spark, rows, 50)


@pytest.mark.parametrize("size", [1, 4, 11])
def test_other_window_sizes_match_brute_force_on_small_vocabulary(spark, size):
    rng = random.Random(size)
    vocab_size = 2 + 60 // size**2
    rows = [
        (rng.randrange(40), generate_text(n, rng.randrange(45), vocab_size))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, size)
