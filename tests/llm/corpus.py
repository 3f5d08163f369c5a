"""Small synthetic corpora for tests."""

import random
from collections import Counter

from lapsewise.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def generate_text(seed, n_words, vocab_size=2000):
    """Generate text from synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join("aeioulnrst"[int(digit)] for digit in f"7{n}") for n in word_ids
    )


def make_documents_df(spark, rows):
    """Build a DataFrame of up to 3 partitions from (id, text) or (id, text, lang, source) rows."""
    return create_small_dataframe(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def make_edge_case_rows():
    """Return edge cases: nulls in each column, blank and very long text, duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n\x0b\x0c\r", "en", None),
        (None, None, None, None),
        (None, generate_text(91, 60), "en", "web"),
        *[(9004, generate_text(92, 70), "en", "web")] * 2,
        (9004, generate_text(93, 80), "en", "web"),
        (-5, "Été İ \U0001f600 x \x1c\x85 A b\x00", "fr", "web"),
        (2**62, generate_text(94, 30_000), "en", "web"),
    ]


def collect_nested_row_counts(df, *columns):
    """Collect a DataFrame's rows as a multiset of nested tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))
