"""The binary Golay code as a fuzzy hash for bit strings of up to 23 bits.

Every 23-bit vector lies within three bits of exactly one of the code's 4,096
codewords. If two vectors differ in at most one bit, the codeword nearest to
the one is at most four bits from the other. So one side is filed under its
nearest codeword and looked up under all codewords within four bits of the
other side (one or six of them), and no such pair is missed.
"""

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def syndrome(vectors: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit vector, read as a polynomial, by the generator."""
    rest = np.array(vectors, dtype=np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """By syndrome: the errors of up to four bits that lead to a codeword, the lightest first.

    Rows with fewer than six repeat the first.
    """
    found = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), weight)], dtype=np.int64)
        for error, s in zip(errors.tolist(), syndrome(errors).tolist()):
            found[s].append(error)
    return np.array([row + row[:1] * (6 - len(row)) for row in found], dtype=np.int64)


PATTERNS = _error_patterns()


def nearby_codewords(vectors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits, nearest first: an array of (n, 6).

    A vector with a single such codeword has it six times.
    """
    vectors = np.asarray(vectors, dtype=np.int64)
    return (vectors[:, None] ^ PATTERNS[syndrome(vectors)]) >> CHECK_BITS
