"""Detect secrets with regex patterns, falling back to randomness tests for unmatched tokens.

Every long token is scored by the tests in :mod:`lapsewise.llm.randomness`. Real keys have uniform
p-values, while those of words and identifiers skew towards zero, less so for shorter tokens. For
each encoding and length band, the number of high p-values in the corpus therefore estimates the
number of keys (Storey, 2002), and hence the false discovery rate at any threshold. Because a
threshold of ``t`` also misses a fraction ``t`` of the real keys, the scan uses the lowest one whose
false discovery rate does not significantly exceed the target. Texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns, batch_udf
from lapsewise.llm.randomness import infer_encoding, compute_randomness_p_value
from lapsewise.llm.spans import SPANS_TYPE, Span, mask_spans, sort_spans, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Minimum p-value for flagging a token as a secret, keyed by (encoding, length band lower bound).
Thresholds = Mapping[tuple[str, int], float]

LENGTH_BANDS = (20, 24, 32, 48, 64, 128)
# Candidate thresholds. A token below the first has clearly failed the randomness tests.
P_VALUE_LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5)

# Standard deviations by which the count of high p-values may fall short due to sampling error.
_CONFIDENCE_Z_SCORE = 3

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}")


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Add ``spans`` (kind, start, end) and ``redacted_text`` to each document.

    The patterns match password, token or key assignments with values of six or more characters,
    access key ids, and long hex strings. Any other token that meets ``thresholds`` is reported as
    kind ``random``. By default, :func:`calibrate` estimates the thresholds from ``docs``.

    A null text is treated as empty and has no spans. Ids are ignored, and duplicate rows get the
    same result. Spans of different kinds may overlap and are merged for redaction. Empty input
    returns no rows. Existing ``spans`` and ``redacted_text`` columns are replaced.
    """
    passthrough = PassthroughColumns(docs, "text")
    if thresholds is None:
        thresholds = calibrate(passthrough.rows, false_discovery_rate)
    redact_udf = batch_udf(
        partial(_redact_secrets, thresholds=thresholds),
        f"spans {SPANS_TYPE}, redacted_text string",
    )
    df = passthrough.rows.withColumn("result", redact_udf("text")).select(
        "*", "result.*"
    )
    return passthrough.restore(df, "spans", "redacted_text")


def calibrate(docs: DataFrame, false_discovery_rate: float = 0.05) -> Thresholds:
    """Estimate thresholds from all distinct tokens in the corpus not covered by a pattern match.

    Only a histogram is collected. Its size is bounded by the number of encodings, bands and levels.
    """
    tokenize_udf = batch_udf(
        lambda text: [
            match[0] for match in _find_unmatched_tokens(text, find_patterns(text))
        ],
        "array<string>",
    )
    classify_udf = batch_udf(_classify_token, "encoding string, band int, level double")
    candidate_docs = docs.filter(F.col("text").rlike(_CANDIDATE_PATTERN.pattern))
    tokens = candidate_docs.select(F.explode(tokenize_udf("text")).alias("token"))
    classified = tokens.select(
        F.xxhash64("token"), classify_udf("token").alias("grade")
    ).distinct()
    histograms = defaultdict(Counter)
    for (encoding, band, level), count in classified.groupBy("grade").count().collect():
        histograms[encoding, band][level] = count
    return {
        stratum: _select_threshold(histogram, false_discovery_rate)
        for stratum, histogram in histograms.items()
    }


def find_patterns(text: str) -> list[Span]:
    """Return each pattern's leftmost, non-overlapping matches that meet its minimum length."""
    spans = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
    return sort_spans(spans, KINDS)


def _select_threshold(
    histogram: Mapping[float, int], false_discovery_rate: float
) -> float:
    max_keys = _key_count_upper_bound(histogram[P_VALUE_LEVELS[-1]] + 1)
    for threshold in P_VALUE_LEVELS:
        discoveries = sum(
            count for level, count in histogram.items() if level >= threshold
        )
        if max_keys * (1 - threshold) >= (1 - false_discovery_rate) * discoveries:
            return threshold
    return P_VALUE_LEVELS[-1]


def _key_count_upper_bound(n_high: int) -> float:
    """Return an upper confidence bound on the key count, given ``n_high`` tokens at the top level.

    ``n_high`` is binomial, so this solves ``n_high = keys * tail_prob - margin * sqrt(keys)``.
    """
    tail_prob = 1 - P_VALUE_LEVELS[-1]
    margin = _CONFIDENCE_Z_SCORE * math.sqrt(tail_prob * (1 - tail_prob))
    return (
        (margin + math.sqrt(margin**2 + 4 * tail_prob * n_high)) / (2 * tail_prob)
    ) ** 2


def _classify_token(token: str) -> tuple[str | None, int, float]:
    """Return a token's encoding, length band and highest p-value level reached (0 if none)."""
    encoding = infer_encoding(token)
    p_value = compute_randomness_p_value(token, encoding) if encoding else 0.0
    band = LENGTH_BANDS[bisect_right(LENGTH_BANDS, len(token)) - 1]
    return encoding, band, (0.0, *P_VALUE_LEVELS)[bisect_right(P_VALUE_LEVELS, p_value)]


def _find_unmatched_tokens(text: str, spans: list[Span]) -> list[re.Match]:
    """Return the candidate tokens that are not fully covered by ``spans``."""
    masked = mask_spans(text, spans)
    return [
        match
        for match in _CANDIDATE_PATTERN.finditer(text)
        if not masked[match.start() : match.end()].isspace()
    ]


def _redact_secrets(text: str | None, thresholds: Thresholds) -> tuple[list[Span], str]:
    text = text or ""
    spans = find_patterns(text)
    for match in _find_unmatched_tokens(text, spans):
        encoding, band, level = _classify_token(match[0])
        if level >= thresholds.get((encoding, band), P_VALUE_LEVELS[0]):
            spans.append(("random", *match.span()))
    spans = sort_spans(spans, KINDS)
    return spans, replace_spans(
        text, [("[secret]", start, end) for _, start, end in spans]
    )
