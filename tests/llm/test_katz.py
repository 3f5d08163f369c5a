"""Test the Katz backoff model against a recursive pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from lapsewise.llm import katz
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_nested_row_counts,
)

START, END = "<s>", "</s>"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def fit_reference_model(texts, order):
    """Return a function for P(word | history), computing backoff weights by summing over unseen words."""
    counts_by_history = defaultdict(Counter)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, length)
        )
        n = Counter(counts.values())
        for r in range(1, 6):
            if n[r] and n[1] > 6 * n[6]:
                correction = 6 * n[6] / n[1]
                discount = ((r + 1) * n[r + 1] / n[r] / r - correction) / (
                    1 - correction
                )
                discounts[length, r] = discount if 0 < discount < 1 else 1
        for ngram, count in counts.items():
            counts_by_history[ngram[:-1]][ngram[-1]] = count

    @cache
    def discounted_probs(history):
        counts = counts_by_history[history]
        discounted = {
            word: r * discounts.get((len(history) + 1, r), 1)
            for word, r in counts.items()
        }
        return {
            word: mass / (counts.total() + (discounted == counts))
            for word, mass in discounted.items()
        }

    @cache
    def backoff_weight(history):
        unseen = [
            word
            for word in [*counts_by_history[()], None]
            if word not in discounted_probs(history)
        ]
        lower_order_mass = (
            sum(probability(history[1:], word) for word in unseen) if history else 1
        )
        return (1 - sum(discounted_probs(history).values())) / lower_order_mass

    def probability(history, word):
        if word in discounted_probs(history):
            return discounted_probs(history)[word]
        return backoff_weight(history) * (
            probability(history[1:], word) if history else 1
        )

    return probability


def generate_sentences(seed, count):
    """Yield texts with a long-tailed vocabulary, in which a word often determines the next."""
    rng = random.Random(seed)
    for _ in range(count):
        word_ids = [1]
        for _ in range(rng.randrange(30)):
            word_ids.append(
                word_ids[-1] + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
            )
        yield " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [*generate_sentences(1, 80), None, "", "same again", "same again"]


@pytest.mark.parametrize(
    ("session", "order"), [("spark", 1), ("cramped_spark", 2), ("spark", 4)], ids=str
)
def test_scores_match_reference_model(request, session, order):
    spark = request.getfixturevalue(session)
    model = katz.fit(
        make_documents_df(spark, [*enumerate(TRAINING_TEXTS)]), order, part_bytes=1500
    )
    rows = [
        *enumerate([*TRAINING_TEXTS[:10], *generate_sentences(2, 15)]),
        *make_edge_case_rows()[:-1],
    ]
    scored = katz.score(model, make_documents_df(spark, rows), part_bytes=700).collect()

    probability = fit_reference_model(TRAINING_TEXTS, order)
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            sum(
                math.log10(probability(ngram[:-1], ngram[-1]))
                for ngram in extract_ngrams(text, order)
            ),
        )
        for doc_id, text, *_ in rows
    ]
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: (str(row[0]), row[1]))
            for results in (scored, expected)
        ),
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-9)

    count_histogram = (
        model.levels[-1].ngrams.entries().groupBy("count").count().collect()
    )
    ngrams = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, order)
    )
    assert dict(count_histogram) == Counter(ngrams.values())


def test_reference_model_is_normalised_and_predicts_held_out_text():
    words = {token for text in TRAINING_TEXTS for token in tokenize(text)} | {
        b"never seen"
    }
    trigram_model = fit_reference_model(TRAINING_TEXTS, 3)
    for history in [
        (START, START),
        (b"w1", b"w2"),
        (b"same", b"again"),
        (b"no", b"w1"),
    ]:
        assert sum(trigram_model(history, word) for word in words) == pytest.approx(1)
    held_out = [
        ngram for text in generate_sentences(3, 40) for ngram in extract_ngrams(text, 2)
    ]
    assert (
        sum(
            math.log(trigram_model((v,), w) / trigram_model((), w)) for v, w in held_out
        )
        > 0
    )


def test_saved_model_gives_same_scores_in_another_session(
    spark, cramped_spark, tmp_path
):
    rows = [*enumerate(TRAINING_TEXTS)]
    model_dir = str(tmp_path / "the model's")
    model = katz.fit(make_documents_df(spark, rows[10:]), part_bytes=1500)
    model.save(model_dir)
    loaded = katz.KatzModel.load(cramped_spark, model_dir)
    expected = collect_nested_row_counts(
        katz.score(model, make_documents_df(spark, rows))
    )
    assert (
        collect_nested_row_counts(
            katz.score(loaded, make_documents_df(cramped_spark, rows), waves=1)
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        model.save(model_dir)


def test_good_turing_discounts():
    count_histogram = {1: 1000, 2: 300, 3: 150, 4: 0}
    assert katz.good_turing_discounts(count_histogram, 2) == pytest.approx(
        (1, 3 / 11, 6 / 11, 1)
    )
    assert katz.good_turing_discounts({2: 5}, 2) == (1, 1, 1, 1)


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = katz.fit(make_documents_df(spark, []))
    assert tuple(katz.score(model, make_documents_df(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
    )
