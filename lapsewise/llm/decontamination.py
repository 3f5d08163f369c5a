"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

A passage is a set of positional shingles. A document window of the same length matches it if it
contains ``required`` of the ``n`` shingles, each near its expected position. A match must contain
at least one of any ``n - required + 1`` shingles, so only that many are used as join keys: the
rarest in the corpus (Chaudhuri et al., 2006; Xiao et al., 2008). Length and position filters prune
most candidates, and the rest are verified word by word. Matching does not shuffle the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns, materialize_lookup, materialize
from lapsewise.llm.text import let, lower_ascii, extract_words

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java's regex engine tests those in one lookup but checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

CONTAMINATION_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage. The defaults require ten consecutive words, verbatim.

    An item's passages are its sliding windows of ``passage_words`` words, or the whole item if it
    is shorter. ``threshold`` is the fraction of a passage's shingles that must match, and ``slack``
    is the maximum distance, in words, of each shingle from its expected position.
    """

    passage_words: int = 10
    shingle_words: int = 3
    threshold: float = 1.0
    slack: int = 0

    def __post_init__(self):
        if min(self.passage_words, self.shingle_words) < 1 or self.slack < 0:
            raise ValueError(
                "Lengths must be positive, and slack must not be negative."
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")


EXACT_MATCH_RULE = MatchRule()


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = EXACT_MATCH_RULE
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``hit_spans`` holds the matches as word positions (zero-based, end exclusive), ``n_hit`` counts
    how many of the ``n_words`` words they cover, and ``item_ids`` lists the matched items as sorted
    strings. ASCII case and punctuation are ignored.

    Null or empty text has no words, in both documents and items. An item with a null id still
    matches but is not listed, and duplicate items are listed once. Each row is evaluated on its own
    full text, even if its id is null or duplicated. An empty benchmark matches nothing, and empty
    ``docs`` return no rows. Existing columns named in ``CONTAMINATION_COLUMNS`` are replaced.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    matches = _find_document_matches(passthrough.rows, benchmark, rule)
    matches = materialize_lookup(
        matches, 40 * F.size("hit_spans") + 2 * F.octet_length(F.to_json("item_ids"))
    )
    keyed_docs = passthrough.rows.withColumns(
        {
            "document": _document_key(),
            "n_words": F.size(extract_words("text", WORD)).cast("long"),
        }
    )
    contamination_columns = {
        "n_hit": F.zeroifnull("n_hit").cast("long"),
        "hit_spans": F.coalesce("hit_spans", F.array()),
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": F.col("n_hit").isNotNull(),
    }
    annotated_docs = keyed_docs.join(matches, "document", "left").withColumns(
        contamination_columns
    )
    return passthrough.restore(annotated_docs, *CONTAMINATION_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = EXACT_MATCH_RULE
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving the columns unchanged."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    matches = materialize_lookup(
        _find_document_matches(passthrough.rows, benchmark, rule).select("document"),
        F.lit(24),
    )
    keyed_docs = passthrough.rows.withColumn("document", _document_key())
    return passthrough.restore(keyed_docs.join(matches, "document", "left_anti"))


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_document_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per document that has at least one match."""
    passages = materialize(
        _extract_passages(PassthroughColumns(benchmark, "item_id", "text").rows, rule)
    )
    passage_items = materialize_lookup(
        passages.select("passage", "item_id").distinct(),
        32 + F.zeroifnull(F.octet_length("item_id")),
    )
    positions = F.transform(
        "hit_spans", lambda span: F.sequence(span.start, span.stop - 1)
    )
    return (
        _find_occurrences(docs, passages, rule)
        .join(passage_items, "passage")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", F.size(F.array_distinct(F.flatten(positions))))
    )


def _extract_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def build_sliding_windows(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - rule.passage_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(
            starts, lambda start: F.slice(words, start, rule.passage_words)
        )

    passage_column = F.explode(
        let(extract_words(lower_ascii("text"), WORD), build_sliding_windows)
    ).alias("wanted")
    return (
        benchmark.select(F.col("item_id").cast("string"), passage_column)
        .filter("size(wanted) > 0")
        .selectExpr(
            "*",
            "md5(concat_ws(' ', wanted)) AS passage",
            f"least(size(wanted), {rule.shingle_words}) AS width",
        )
        .selectExpr("*", "size(wanted) - width + 1 AS shingles")
        .selectExpr("*", f"int(ceil(shingles * {rule.threshold:.9f})) AS required")
    )


def _find_occurrences(
    docs: DataFrame, passages: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the ``document``, ``passage``, ``start`` and ``stop`` of every verified match."""
    widths, max_passage_words = passages.agg(
        F.collect_set("width"), F.max(F.size("wanted"))
    ).first()
    shingles = _document_shingles(
        docs, sorted(widths) or [1], (max_passage_words or 0) + rule.slack
    )
    prefixes = materialize_lookup(
        _select_prefix_shingles(passages.drop("item_id").distinct(), shingles),
        32 + 16 * F.size("wanted") + F.octet_length(F.concat_ws("", "wanted")),
    )
    # The tokens alone can still be broadcast when the passages exceed the broadcast threshold.
    tokens = materialize_lookup(prefixes.select("token").distinct())
    start_expr = f"explode(sequence(at - place - {rule.slack}, at - place + {rule.slack})) AS start"
    candidate_words = F.expr("slice(context, start - context_start + 1, size(wanted))")
    return (
        shingles.join(tokens, "token", "left_semi")
        .join(prefixes, "token")
        .filter("n_words - width + 1 >= required")
        .selectExpr("*", start_expr)
        .filter("start BETWEEN 0 AND greatest(n_words - size(wanted), 0)")
        .filter(
            let(
                candidate_words, lambda words: _count_shingle_overlap(words, rule.slack)
            )
            >= F.col("required")
        )
        .selectExpr(
            "document",
            "passage",
            "start",
            "least(start + size(wanted), n_words) AS stop",
        )
    )


def _document_shingles(
    docs: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Return a hashed ``token`` per shingle, with the words within ``radius`` as ``context``."""
    words = extract_words(lower_ascii("text"), WORD).alias("words")
    tokens = [
        F.xxhash64(*(F.expr(f"get(words, at + {i})") for i in range(n))) for n in widths
    ]
    # posexplode_outer stops the optimiser from inferring a filter that tokenises each text again.
    return (
        docs.select(_document_key().alias("document"), words)
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select("*", F.explode(F.array(*tokens)).alias("token"))
        .selectExpr(
            "document",
            "token",
            "at",
            "size(words) AS n_words",
            f"greatest(at - {radius}, 0) AS context_start",
            f"slice(words, greatest(at - {radius}, 0) + 1, {2 * radius}) AS context",
        )
    )


def _select_prefix_shingles(passages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each passage's rarest shingles as its prefix, then drop those not in the corpus."""
    shingles = passages.selectExpr(
        "*", "explode(sequence(0, shingles - 1)) AS place"
    ).withColumn("token", F.expr("xxhash64(slice(wanted, place + 1, width))"))
    tokens = materialize_lookup(shingles.select("token").distinct())
    frequencies = (
        corpus.select("token")
        .join(tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarity_window = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("count"), "place"
    )
    return (
        shingles.join(frequencies, "token", "left")
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter("rarity <= shingles - required + 1 AND count > 0")
        .drop("rarity", "count")
    )


def _count_shingle_overlap(candidate_words: Column, slack: int) -> Column:
    """Count the passage's shingles in ``candidate_words`` within ``slack`` of their positions."""

    def has_match(position: Column) -> Column:
        nearby_positions = F.sequence(
            F.greatest(position - slack, F.lit(1)), position + slack
        )
        shingle = F.slice("wanted", position, "width")
        return F.exists(
            nearby_positions,
            lambda start: F.slice(candidate_words, start, "width") == shingle,
        )

    return F.size(F.filter(F.sequence(F.lit(1), "shingles"), has_match))
