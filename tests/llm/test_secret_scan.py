"""Tests for pattern-based and randomness-based secret detection. All credentials are synthetic."""

import random
from collections import Counter

import pytest

from lapsewise.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    compute_randomness_p_value,
)
from lapsewise.llm.secret_scan import (
    LENGTH_BANDS,
    P_VALUE_LEVELS,
    calibrate,
    find_patterns,
    scan_secrets,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows

NAME_PARTS = (
    "Get Set Xml Io Id V2 Url Db Ui To By On Map Key Tcp S3 Raw Max Job".split()
)


def random_key(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('\U0001f600 API_Key\' :  "abc.12"', [("assign", 2, 21)]),
        ("passwd=12345 secret = token=abcdef", [("assign", 13, 34)]),
        ("ſecret=abcdefgh toKen=abcdefgh", []),
        ("AKIA" + "X" * 15 + " xAKIA" + "7" * 16, [("access", 21, 41)]),
        ("a" * 23 + "G" + "0" * 24, [("hex", 24, 48)]),
        ("token=" + "f" * 30, [("assign", 0, 36), ("hex", 6, 36)]),
    ],
)
def test_find_patterns_returns_leftmost_matches_meeting_min_length(text, expected):
    assert find_patterns(text) == expected


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [24, 200])
def test_random_keys_have_roughly_uniform_p_values(encoding, length):
    rng = random.Random(length)
    p_values = [
        compute_randomness_p_value(random_key(rng, encoding, length), encoding)
        for _ in range(600)
    ]
    assert sum(p >= 0.5 for p in p_values) == pytest.approx(300, abs=50)
    assert sum(p < P_VALUE_LEVELS[0] for p in p_values) <= 8
    assert infer_encoding(random_key(rng, encoding, 2000)) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    between, within, runs, serial = range(4)
    assert (
        run_randomness_tests("thequickbrownfoxjumpsvlazydg", "base62")[between] < 1e-6
    )
    assert run_randomness_tests("aZ3aZ3aZ3aZ3aZ3aZ3aZ3aZ3", "base62")[within] < 1e-6
    assert run_randomness_tests("08192a3b4c5d6e7f" * 2, "hex")[runs] < 1e-6
    assert (
        run_randomness_tests("".join(sorted("0123456789abcdef" * 3)), "hex")[serial]
        < 1e-6
    )


def test_redacts_keys_and_preserves_words_paths_and_edge_case_rows(spark):
    key = random_key(random.Random(1), "base62", 32)
    benign_text = (
        "Donaudampfschifffahrtsgesellschaft /usr/share/doc/some-long_name " + "-" * 40
    )
    rows = [(1, f"é {key}, password: {key} {benign_text}"), *make_edge_case_rows()]
    result = scan_secrets(make_documents_df(spark, rows)).collect()
    (flagged_row,) = (row for row in result if row.spans)
    assert [tuple(span) for span in flagged_row.spans] == [
        ("random", 2, 34),
        ("assign", 36, 78),
    ]
    assert Counter(row.redacted_text for row in result) == Counter(
        [
            f"é [secret], [secret] {benign_text}",
            *(row[1] or "" for row in make_edge_case_rows()),
        ]
    )


def test_calibration_raises_thresholds_only_for_lengths_with_false_positives(spark):
    rng = random.Random(4)
    identifiers = ["".join(rng.choices(NAME_PARTS, k=12))[:21] for _ in range(4000)]
    short_keys, long_keys = (
        [random_key(rng, "base62", length) for _ in range(300)] for length in (21, 50)
    )
    docs_df = make_documents_df(
        spark,
        [*enumerate([*identifiers, *short_keys, *long_keys, *[identifiers[0]] * 500])],
    )
    thresholds = calibrate(docs_df)
    assert thresholds["base62", 48] == P_VALUE_LEVELS[0] < thresholds["base62", 20]

    flagged = {
        row.text
        for row in scan_secrets(docs_df, thresholds=thresholds).collect()
        if row.spans
    }
    uncalibrated_matches = [
        name
        for name in identifiers
        if compute_randomness_p_value(name, "base62") >= P_VALUE_LEVELS[0]
    ]
    assert len(flagged & set(long_keys)) >= 295
    assert len(flagged & set(identifiers)) < len(uncalibrated_matches) / 4


def test_sampling_noise_in_p_values_does_not_reduce_recall_in_any_band(spark):
    # Synthetic keys: 100 per length band, with 42 at the highest p-value level (50 expected).
    rng, keys = random.Random(8), []
    for length in LENGTH_BANDS:
        candidates = [random_key(rng, "base62", length) for _ in range(400)]
        candidates = [key for key in candidates if infer_encoding(key) == "base62"]
        high_p_keys = [
            key
            for key in candidates
            if compute_randomness_p_value(key, "base62") >= P_VALUE_LEVELS[-1]
        ]
        keys += (
            high_p_keys[:42]
            + [key for key in candidates if key not in high_p_keys][:58]
        )
    assert Counter(map(len, keys)) == dict.fromkeys(LENGTH_BANDS, 100)

    result = scan_secrets(make_documents_df(spark, [*enumerate(keys)])).collect()
    detected_by_length = Counter(len(row.text) for row in result if row.spans)
    expected_keys = [
        key
        for key in keys
        if compute_randomness_p_value(key, "base62") >= P_VALUE_LEVELS[0]
    ]
    assert detected_by_length == Counter(map(len, expected_keys))
    assert detected_by_length.total() >= 0.98 * len(keys)
