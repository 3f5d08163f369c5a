"""Tests for PII and quasi-identifier redaction. All people, addresses and numbers are synthetic."""

import math
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewise.llm.pii import find_entities, sanitise
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def extract_entities(text):
    return [(kind, text[start:end]) for kind, start, end in find_entities(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\U0001f600 a.b+c@mail.example.org.", [("email", "a.b+c@mail.example.org")]),
        ("a@b a@b@c.d_e@f.g", [("email", "b@c.d"), ("email", "_e@f.g")]),
        ("192.0.2.0255, 192.0.2.256", [("ip", "192.0.2.0255")]),
        ("999.192.0.2.1", []),
        ("4111 1111-1111 1111 or 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("0" * 11 + "x" + "0" * 12 + "x" + "0" * 20, [("card", "0" * 12)]),
        ("+1 (202) 555-0100. +1 555-0100", [("phone", "+1 (202) 555-0100")]),
        ("1.2.3.4@example.org", [("email", "1.2.3.4@example.org"), ("ip", "1.2.3.4")]),
        ("١.٢.٣.٤", []),
    ],
)
def test_finds_valid_leftmost_entity_matches(text, expected):
    assert extract_entities(text) == expected


@given(st.text("a1@._- ", max_size=40))
def test_linear_time_patterns_match_naive_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    expected = {("email", *match.span()) for match in emails}
    expected |= {
        ("ip", *m.span()) for m in ips if max(map(int, m[0].split("."))) <= 255
    }
    assert {
        span for span in find_entities(text) if span[0] in ("email", "ip")
    } == expected


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    assert (
        extract_entities("a" * 500_000 + " @ " + "1" * 500_000 + " 1.1.1." + "9" * 9000)
        == []
    )
    assert time.process_time() - start_time < 5


def test_generalises_or_removes_quasi_identifiers_and_preserves_clean_texts(any_spark):
    clean_rows = [
        (n, f"the spring, nurse of {generate_text(n, 9)}") for n in range(60)
    ] + make_edge_case_rows()
    pii_text = "nurse of Springfield, Zyx Vole: A@example.org"
    repeated_mentions = [(100 + n, f"The Qux{n} {pii_text}") for n in range(3)]
    single_mention = (200, "Hapax of b@example.org")
    result = sanitise(
        make_documents_df(any_spark, [*clean_rows, *repeated_mentions, single_mention])
    ).collect()
    redacted = {row.doc_id: row for row in result if row.spans}

    assert len(result) == len(clean_rows) + 4 and sorted(redacted) == [
        100,
        101,
        102,
        200,
    ]
    assert all(
        row.sanitised_text == (row.text or "") for row in result if not row.spans
    )
    assert redacted[200].sanitised_text == "[removed] of [email]"
    assert (
        redacted[100].sanitised_text
        == "The Qux0 nurse of Spr*, [removed] [removed]: [email]"
    )
    assert [tuple(span) for span in redacted[100].spans] == [
        ("generalised", 18, 29),
        ("removed", 31, 34),
        ("removed", 35, 39),
        ("email", 41, 54),
    ]


@pytest.mark.parametrize("n_others", [100, 3000])
def test_redacts_names_mentioned_only_once_or_twice(spark, n_others):
    texts = [
        "ask Quillon at q@example.org",
        "Quillon is q@example.org",
        "ask Marwick at 192.0.2.7",
    ]
    texts += [f"ask what is at market {generate_text(n, 5)}" for n in range(n_others)]
    result = sorted(sanitise(make_documents_df(spark, [*enumerate(texts)])).collect())
    assert [row.sanitised_text for row in result] == [
        "ask [removed] at [email]",
        "[removed] is [email]",
        "ask Mar* at [ip]",
        *texts[3:],
    ]


@pytest.mark.parametrize("smoothing", [0, 0.5])
def test_sanitises_only_terms_that_reach_mutual_information_threshold(spark, smoothing):
    rng, texts = random.Random(2), []
    for _ in range(120):
        people = rng.sample(range(6), rng.choice([0, 0, 0, 1, 2]))
        words = {f"t{rng.randrange(60)}" for _ in range(4)}
        words |= {f"t{10 * person + rng.randrange(3)}" for person in people}
        texts.append(
            words
            | {f"{name}{person}@example.org" for person in people for name in "ab"}
        )
    texts += texts[:15]
    texts += [
        {f"t{n}", f"r{n % 7}", f"u{n}", f"rare{n % 8}@example.org"} for n in range(12)
    ]

    def doc_fraction(*words):
        return sum(text.issuperset(words) for text in texts) / len(texts)

    def discloses(term, entity):
        prior_weight = smoothing / len(texts)
        p_entity_given_term = (
            doc_fraction(term, entity) + prior_weight * doc_fraction(entity)
        ) / (doc_fraction(term) + prior_weight)
        pmi = math.log(p_entity_given_term / doc_fraction(entity))
        return pmi >= 0.5 * -math.log(doc_fraction(entity))

    expected = [
        {
            t
            for t in text
            if "@" not in t
            and any(discloses(t, entity) for entity in text if "@" in entity)
        }
        for text in texts
    ]
    docs = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    assert sum(map(len, expected)) > 20
    assert expected == [
        {row.text[span.start : span.end] for span in row.spans if span.kind != "email"}
        for row in sorted(
            sanitise(docs, max_disclosure=0.5, smoothing=smoothing).collect()
        )
    ]
