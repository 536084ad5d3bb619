"""Hashed features of many texts at once, computed on their UTF-8 bytes."""

from typing import Iterable, Tuple

import numpy as np

# An odd multiplier, so it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Bytes handled at a time; longer texts are cut at white space.
CHUNK = 1 << 18


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... as 64-bit integers that wrap around."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = powers(BASE, CHUNK + 1), powers(INVERSE, CHUNK + 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def runs(data: np.ndarray, kind: np.ndarray) -> Tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the maximal runs of bytes of one kind; kind 0 separates."""
    own = kind[data]
    edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
    starts, ends = edges[:-1], edges[1:]
    keep = own[starts] > 0
    starts, ends = starts[keep], ends[keep]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[:len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * INVERSES[starts])


def chunks(text: bytes, size: int = CHUNK) -> Iterable[bytes]:
    """A text in pieces of at most ``size`` bytes, cut at a space where there is one."""
    at = 0
    while len(text) - at > size:
        cut = text.rfind(b" ", at + 1, at + size)
        cut = at + size if cut < 0 else cut
        yield text[at:cut]
        at = cut
    yield text[at:]
