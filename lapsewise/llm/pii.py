"""Remove personal data, and the terms from which a reader of the corpus could infer it again.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers that
patterns find. Knowing one is worth its information content, ``IC(c) = -log P(c)``, and a term ``t``
gives ``PMI(c, t) = log(P(c | t) / P(c))`` of that away. A term that gives away too large a share is
generalised, or removed if its general form still does (Sánchez and Batet, 2016). All probabilities
are shares of the documents of the whole corpus.

Only the documents that hold an entity are ever shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.frames import (
    PassthroughColumns,
    batch_udf,
    materialize_lookup,
    materialize,
)
from lapsewise.llm.spans import SPANS_TYPE, Span, mask_spans, sort_spans, replace_spans
from lapsewise.llm.text import coalesce_empty

ENTITY_KINDS = ("email", "ip", "card", "phone")
KINDS = (*ENTITY_KINDS, "generalised", "removed")

# The optional domain and the lookbehind keep matching linear, not quadratic, on long character runs.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_TERM_PATTERN = re.compile(r"\w+")

# Terms are generalised by truncating them to a prefix, as is done for postcodes.
_STEM_LENGTH = 3


def sanitise(
    docs_df: DataFrame, max_disclosure: float = 0.9, smoothing: float = 0.5
) -> DataFrame:
    """Add ``spans`` (kind, start, end) and ``sanitised_text`` to each document.

    Entities are replaced with ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``. Another term in the
    same document discloses an entity if their PMI is at least ``max_disclosure`` times the entity's
    information content, however rare either is. Such a term is truncated to its stem, as in
    ``Spr*``, or replaced with ``[removed]`` if it has no shorter stem or the stem also discloses.

    Low counts overestimate the PMI, so each term is assumed to occur in ``smoothing`` additional
    documents that contain the entity at the corpus-wide rate. A value of 0 gives the unsmoothed
    PMI, which is the only one that can reach a ``max_disclosure`` of 1.

    Documents without entities are unchanged, and null text becomes an empty string. Ids are not
    used. Duplicate rows are all counted and get the same result. An entity that occurs in every
    document carries no information, so no term discloses it. Empty input returns no rows. Existing
    ``spans`` and ``sanitised_text`` columns are overwritten.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must be above 0 and at most 1.")
    if smoothing < 0:
        raise ValueError("smoothing must not be negative.")
    passthrough = PassthroughColumns(docs_df, "text")
    df = passthrough.rows.withColumn(
        "entities", batch_udf(_extract_entities, "array<string>")("text")
    )
    pii_df = materialize(
        df.filter("size(entities) > 0").withColumn("digest", F.unhex(F.md5("text")))
    )
    disclosing_df = _find_disclosing_terms(
        pii_df, passthrough.rows.select("text"), max_disclosure, smoothing
    )
    disclosing_df = materialize_lookup(
        disclosing_df, 16 + 6 * F.octet_length(F.to_json("terms"))
    )
    sanitise_udf = batch_udf(
        _sanitise_text, f"spans {SPANS_TYPE}, sanitised_text string"
    )
    sanitised_df = pii_df.join(disclosing_df, "digest", "left").withColumn(
        "result", sanitise_udf("text", "terms")
    )
    default_columns = {
        "spans": F.array().cast(SPANS_TYPE),
        "sanitised_text": coalesce_empty("text"),
    }
    no_pii_df = df.filter("size(entities) = 0").withColumns(default_columns)
    return passthrough.restore(
        sanitised_df.select("*", "result.*"), *default_columns
    ).union(passthrough.restore(no_pii_df, *default_columns))


def find_entities(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each entity kind that pass validation."""
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans, KINDS)


def _find_disclosing_terms(
    pii_df: DataFrame, corpus_df: DataFrame, max_disclosure: float, smoothing: float
) -> DataFrame:
    """Return, for each text ``digest``, the ``terms`` and stems that disclose one of its entities."""
    texts_df = materialize(
        pii_df.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
            F.first("entities").alias("entities"),
        )
    )
    cohorts_df = materialize_lookup(
        _group_cooccurring_entities(texts_df), F.octet_length("digest")
    )
    extract_terms_udf = batch_udf(
        lambda text: list(_extract_terms(text)), "array<string>"
    )
    terms_df = materialize(
        texts_df.select(
            "digest", "copies", F.explode_outer(extract_terms_udf("text")).alias("term")
        )
    )
    frequencies_df = _document_frequencies(corpus_df, terms_df)
    prior = F.col("n_entity") / corpus_df.count()
    information_content = -F.log(prior)

    def is_disclosing(cooccurrence_count: Column) -> Column:
        posterior = (cooccurrence_count + smoothing * prior) / (
            F.col("n_term") + smoothing
        )
        pmi = information_content + F.log(posterior)
        return (information_content > 0) & (pmi >= max_disclosure * information_content)

    # Prune pairs that cannot reach the threshold even at their maximum possible co-occurrence count.
    candidates_df = materialize(
        terms_df.join(
            materialize_lookup(frequencies_df, F.octet_length("term")), "term"
        )
        .join(cohorts_df, "digest")
        .filter(is_disclosing(F.least("n_term", "n_entity")))
    )
    disclosing_df = (
        candidates_df.groupBy("cohort", "n_entity", "term", "n_term")
        .agg(F.sum("copies").alias("n_together"))
        .filter(is_disclosing(F.col("n_together")))
        .select("cohort", "term")
    )
    return (
        candidates_df.join(
            materialize_lookup(disclosing_df, F.octet_length("term")),
            ["cohort", "term"],
        )
        .groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
    )


def _group_cooccurring_entities(texts_df: DataFrame) -> DataFrame:
    """Return each text's entities, grouping those that always co-occur into one ``cohort``.

    They share the same statistics, so a duplicated list of many addresses is joined to its terms once.
    """
    mentions_df = texts_df.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    entities_df = mentions_df.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("digest")).alias("cohort"),
        F.sum("copies").alias("n_entity"),
    )
    joined_df = mentions_df.join(
        materialize_lookup(entities_df, F.octet_length("entity")), "entity"
    )
    return joined_df.select("digest", "cohort", "n_entity").distinct()


def _document_frequencies(corpus_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return the document frequency ``n_term`` of each ``term`` in ``terms_df``."""
    terms_df = materialize_lookup(
        terms_df.select("term").distinct(), F.octet_length("term")
    )
    counts_df = corpus_df.mapInArrow(_count_terms, "term string, n long").join(
        terms_df, "term", "semi"
    )
    return counts_df.groupBy("term").agg(F.sum("n").alias("n_term"))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch["text"]:
            counts.update(_extract_terms(text.as_py() or ""))
        terms = pa.array(counts.keys(), pa.string())
        frequencies = pa.array(counts.values(), pa.int64())
        yield pa.record_batch({"term": terms, "n": frequencies})


def _extract_entities(text: str | None) -> list[str]:
    """Return the distinct entities in a text, normalised for case and punctuation."""
    entities = (
        (kind, text[start:end].lower())
        for kind, start, end in find_entities(text or "")
    )
    return sorted(
        {
            value if kind in ("email", "ip") else _extract_digits(value)
            for kind, value in entities
        }
    )


def _extract_terms(text: str) -> set[str]:
    """Return the distinct lowercase terms outside entity spans, along with their stems."""
    terms = set(
        map(str.lower, _TERM_PATTERN.findall(mask_spans(text, find_entities(text))))
    )
    return terms | {f"{stem}*" for stem in {term[:_STEM_LENGTH] for term in terms}}


def _sanitise_text(text: str, disclosing: list[str] | None) -> tuple[list[Span], str]:
    spans, disclosing_terms = find_entities(text), set(disclosing or ())
    for match in _TERM_PATTERN.finditer(
        mask_spans(text, spans) if disclosing_terms else ""
    ):
        if (term := match[0].lower()) in disclosing_terms:
            has_safe_stem = (
                len(match[0]) > _STEM_LENGTH
                and f"{term[:_STEM_LENGTH]}*" not in disclosing_terms
            )
            spans.append(("generalised" if has_safe_stem else "removed", *match.span()))
    spans = sort_spans(spans, KINDS)
    replacements = [
        (
            (
                f"{text[start : start + _STEM_LENGTH]}*"
                if kind == "generalised"
                else f"[{kind}]"
            ),
            start,
            end,
        )
        for kind, start, end in spans
    ]
    return spans, replace_spans(text, replacements)


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(text))


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
