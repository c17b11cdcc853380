"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding therefore hashes a word to a 12-bit index that is often unchanged by a bit flip.
A word at distance 3 lies on a decoding boundary, where one more flip gives one of five other indices.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
KEY_BITS = 24

_INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - _INDEX_BITS
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_MAX_NEIGHBORS = 6


@cache
def _check_bits() -> np.ndarray:
    """Return the check bits (low bits) of each codeword, indexed by its high bits."""
    remainders = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _check_bits()[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


@cache
def _error_patterns() -> np.ndarray:
    """Return the unique error pattern of up to three bits for each syndrome."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    return patterns[np.argsort(_syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _error_patterns()[_syndromes(words)]) >> _CHECK_BITS


@cache
def _neighbor_index_deltas() -> np.ndarray:
    """Return each syndrome's XOR deltas to the indices one bit flip away, padded by repetition."""
    deltas = decode(_error_patterns()[:, None] ^ (1 << np.arange(WORD_BITS)))
    return np.array([np.resize(np.union1d(row, [0]), _MAX_NEIGHBORS) for row in deltas])


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return six keys per word, such that words within Hamming distance 1 share a key.

    A key is the unordered pair of the word's index and a neighbor index, including itself, so all
    six are equal unless the word is on a decoding boundary. Words one bit apart have equal or mutually
    neighboring indices. Pairs are about 20 times more selective than neighbor indices alone.
    """
    indices = decode(words)[:, None]
    neighbors = indices ^ _neighbor_index_deltas()[_syndromes(words)]
    return np.minimum(indices, neighbors) << _INDEX_BITS | np.maximum(
        indices, neighbors
    )
