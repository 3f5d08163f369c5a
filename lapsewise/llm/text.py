"""Tokenization and text helpers for column expressions and Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: str | Column, pattern: str = WORD) -> Column:
    """Extract all words in order. A null text returns an empty array."""
    return F.regexp_extract_all(coalesce_empty(text), F.lit(pattern), 0)


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
