"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word decodes to one of 4096 codewords, and a word and its one-bit neighbours decode to
at most six. Of two words at Hamming distance 1, one has odd parity. Odd-parity words use all those
codeword indices as keys and even-parity words use only their own, so the two always share a key.

A fingerprint is split into three segments. With three differing bits, either each segment differs
by one bit, or one segment is identical and another differs by at most one bit. Each case has its
own key type.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NO_KEY = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS)))
    return words


def _build_error_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int64
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_ERRORS = _build_error_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _ERRORS[_compute_syndromes(words)]) >> _CHECK_BITS


def _build_neighbour_table() -> np.ndarray:
    """Map each syndrome to the XOR masks from a word's index to its neighbours', zero first."""
    table = np.full((len(_ERRORS), 6), _NO_KEY, np.int64)
    for syndrome, neighbours in enumerate(
        decode(_ERRORS[:, None] ^ (1 << np.arange(_LENGTH))).tolist()
    ):
        xor_masks = sorted({0, *neighbours})
        table[syndrome, : len(xor_masks)] = xor_masks
    return table


_NEIGHBOURS = _build_neighbour_table()


def segment_keys(words: np.ndarray) -> np.ndarray:
    """Return six columns of codeword indices per word, padded with negative values."""
    xor_masks = _NEIGHBOURS[_compute_syndromes(words)]
    xor_masks[np.bitwise_count(words) % 2 == 0, 1:] = _NO_KEY
    return np.where(xor_masks < 0, _NO_KEY, decode(words)[:, None] ^ xor_masks)


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of blocking keys and fingerprints, about fifty keys per fingerprint.

    Any two fingerprints within Hamming distance 3 share a key.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    first, second, third = keys_by_segment = [
        segment_keys(segment) for segment in segments
    ]
    all_fuzzy_keys = (
        first[:, :, None, None] << 2 * _INDEX_BITS
        | second[:, None, :, None] << _INDEX_BITS
        | third[:, None, None, :]
    )
    exact_segment_keys = [
        key_type << 3 * _INDEX_BITS
        | segments[exact_index][:, None] << _INDEX_BITS
        | keys_by_segment[fuzzy_index]
        for key_type, (exact_index, fuzzy_index) in enumerate(
            permutations(range(len(segments)), 2), start=1
        )
    ]
    keys = np.hstack(
        [all_fuzzy_keys.reshape(len(fingerprints), 6**3), *exact_segment_keys]
    )
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], fingerprints[rows]
