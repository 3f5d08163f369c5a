"""Statistical tests for whether a token could have been drawn at random from its alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from lapsewise.llm.chi_squared import survival_function

# Alphabets used to encode secret keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    token_chars = set(token)
    return next(
        (name for name in ENCODINGS if token_chars <= set("".join(ENCODINGS[name]))),
        None,
    )


def compute_randomness_p_value(token: str, encoding: str) -> float:
    """Combine the tests' p-values with Fisher's method: uniform for random keys, near 0 for words."""
    p_values = run_randomness_tests(token, encoding)
    return survival_function(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def run_randomness_tests(
    token: str, encoding: str
) -> tuple[float, float, float, float]:
    """Return p-values for between-class and within-class uniformity, runs, and serial correlation."""
    alphabet = "".join(ENCODINGS[encoding]).encode()
    translation_table = bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    symbols = np.frombuffer(token.encode().translate(translation_table), np.uint8)
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    return (
        *_uniformity_p_values(symbols, class_sizes),
        _runs_p_value(symbols, len(alphabet)),
        _serial_correlation_p_value(symbols, len(alphabet)),
    )


def _uniformity_p_values(
    symbols: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Run independent chi-squared tests of uniformity between and within character classes.

    They are separate because most of the signal in a short token is in its class counts.
    """
    alphabet_size = int(class_sizes.sum())
    counts = np.bincount(symbols, minlength=alphabet_size)
    class_counts = np.add.reduceat(counts, np.cumsum(class_sizes) - class_sizes)
    expected_class_counts = len(symbols) * class_sizes / alphabet_size
    chi2_between = (
        (class_counts - expected_class_counts) ** 2 / expected_class_counts
    ).sum()
    expected_counts = np.repeat(class_counts / class_sizes, class_sizes)
    chi2_within = (
        (counts - expected_counts)[expected_counts > 0] ** 2
        / expected_counts[expected_counts > 0]
    ).sum()
    dof_within = int((class_sizes - 1)[class_counts > 0].sum())
    return survival_function(chi2_between, len(class_sizes) - 1), survival_function(
        chi2_within, dof_within
    )


def _runs_p_value(symbols: np.ndarray, alphabet_size: int) -> float:
    """Return the runs test p-value. A random token switches alphabet halves with probability 1/2."""
    num_pairs = len(symbols) - 1
    num_transitions = np.count_nonzero(np.diff(symbols >= alphabet_size // 2))
    return survival_function((2 * num_transitions - num_pairs) ** 2 / num_pairs, 1)


def _serial_correlation_p_value(symbols: np.ndarray, alphabet_size: int) -> float:
    standardised = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return survival_function(
        float(standardised[1:] @ standardised[:-1]) ** 2 / (len(symbols) - 1), 1
    )
