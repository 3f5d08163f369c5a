"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import chi_squared
from lapsewise.llm.frames import PassthroughColumns, materialize_lookup, materialize
from lapsewise.llm.mcd import RobustEstimator
from lapsewise.llm.text import WORD, let, coalesce_empty, extract_words

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
)
QUALITY_RESULT_COLUMNS = ("base_failed", "distance", "kept")

REPEAT_WINDOW = 8

# Each statistic, transformed to be approximately normal, and its minimum scale. Most prose has no
# symbols or repetition at all, so without that minimum a single occurrence would be an outlier.
_OUTLIER_FEATURES = (
    ("ln(n_words)", 0.5),
    ("ln(word_chars / n_words)", 0.08),
    ("asin(sqrt(n_symbols / word_chars))", 0.05),
    ("asin(sqrt(n_letters / word_chars))", 0.08),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    ("asin(sqrt(n_repeat_words / n_words))", 0.15),
)
_GRID_RESOLUTION = 64


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, computed over the full text. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>`` and
    ``n_letters`` counts letters and combining marks. ``n_lines`` counts lines that contain a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by any eight-word window that occurs more than once in the text. Existing columns with these
    names are overwritten.
    """
    passthrough = PassthroughColumns(docs_df, "text")
    text = coalesce_empty("text")
    split_columns = {
        "words": extract_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
    }
    df = passthrough.rows.withColumns(split_columns)
    df = df.withColumns({name: count.cast("long") for name, count in counts.items()})
    return passthrough.restore(df, *STATISTIC_COLUMNS)


def with_verdicts(
    statistics_df: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support: float = 0.75,
    significance: float = 1e-6,
    min_documents: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of :func:`with_statistics`.

    A document fails the base checks if it is too short (including null or empty text) or too
    repetitive. A minimum covariance determinant estimate is fitted to the rest for each language
    and source, with support fraction ``support``. ``distance`` is the Mahalanobis distance from that
    estimate. A document is rejected if its p-value under normality is below ``significance``.

    A source with fewer than ``min_documents`` documents in a language falls back to the estimate
    for the whole language. If that group is also too small, the distance is null and the document
    is kept. A null language or source is treated as a distinct value. Duplicate rows are all counted
    and get the same result. Empty input returns no rows. Existing ``QUALITY_RESULT_COLUMNS`` are
    overwritten.
    """
    passthrough = PassthroughColumns(
        statistics_df, "lang", "source", *STATISTIC_COLUMNS
    )
    too_short_sql = f"n_words < {max(min_words, 1)}"
    base_failed_sql = (
        f"{too_short_sql} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    features = {
        f"x{i}": F.expr(
            f"if(base_failed, NULL, rint({expr} / {scale} * {_GRID_RESOLUTION}) / {_GRID_RESOLUTION})"
        )
        for i, (expr, scale) in enumerate(_OUTLIER_FEATURES)
    }
    strata = {
        "of_source": F.xxhash64(F.to_json(F.array("lang", "source"))),
        "of_language": F.xxhash64(F.to_json(F.array("lang"))),
    }
    df = passthrough.rows.withColumn("base_failed", F.expr(base_failed_sql))
    df = materialize(df.withColumns(features | strata))
    stratum = F.explode(F.array(*strata)).alias("stratum")
    estimator = RobustEstimator(len(features), support, min_documents)
    estimates_df = estimator.fit(
        df.filter("NOT base_failed").select(stratum, *features)
    )

    df = df.withColumn("distance", F.lit(None).cast("double"))
    for stratum_key in strata:
        df = (
            df.join(
                estimates_df.withColumnRenamed("stratum", stratum_key),
                stratum_key,
                "left",
            )
            .withColumn(
                "distance", F.coalesce("distance", F.sqrt(estimator.squared_distance()))
            )
            .drop(*estimates_df.columns)
        )
    max_distance = chi_squared.critical_value(significance, len(features)) ** 0.5
    passes_checks = ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    return passthrough.restore(
        df.withColumn("kept", passes_checks), *QUALITY_RESULT_COLUMNS
    )


def drop_low_quality(docs_df: DataFrame, **quality_options) -> DataFrame:
    """Return the rows that pass :func:`with_verdicts`, with all columns unchanged."""
    passthrough = PassthroughColumns(docs_df, "text", "lang", "source")
    # This key fully determines the result, so the text need not be carried with the statistics.
    keyed_df = passthrough.rows.withColumn(
        "case", F.expr("struct(md5(text) AS digest, lang, source)")
    )
    statistics_df = with_statistics(
        keyed_df.select("case", "text", "lang", "source")
    ).drop("text")
    rejected_df = (
        with_verdicts(statistics_df, **quality_options)
        .filter("NOT kept")
        .select("case")
        .distinct()
    )
    rejected_df = materialize_lookup(rejected_df, F.octet_length(F.to_json("case")))
    return passthrough.restore(keyed_df.join(rejected_df, "case", "left_anti"))


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
        )
        covered_count = let(
            let(F.sort_array(indexed_hashes), _find_duplicate_window_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), covered_count
        ).otherwise(0)

    window_hashes = _hash_ngrams(words, REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(window_hashes, count_from_hashes)
    ).otherwise(0)


def _hash_ngrams(words: Column, length: int) -> Column:
    """Compute a 64-bit hash of each n-gram recursively from the two shorter n-grams that cover it."""
    if length == 1:
        return words
    offset = length // 2
    num_ngrams = F.size(words) - length + 1

    def hash_pairs(sub_ngrams: Column) -> Column:
        prefixes = F.slice(sub_ngrams, 1, num_ngrams)
        suffixes = F.slice(sub_ngrams, 1 + offset, num_ngrams)
        return F.zip_with(
            prefixes, suffixes, lambda prefix, suffix: F.xxhash64(prefix, suffix)
        )

    return let(_hash_ngrams(words, length - offset), hash_pairs)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate windows, given windows sorted by hash."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window.hash.isin(
            F.get(ordered, index - 1).hash, F.get(ordered, index + 1).hash
        )

    return F.sort_array(F.filter(ordered, is_duplicate).getField("at"))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given ascending start positions.

    The first window has no predecessor, so it counts in full.
    """
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
