"""Document fingerprints by winnowing: a few hashes per text that shared passages cannot avoid.

Every run of ``gram_words`` words is hashed, and of each ``window`` hashes in
a row the smallest is selected, the rightmost where several are equal. Two
texts that share a passage of ``window + gram_words - 1`` words therefore
share at least one selected hash, and no passage shorter than ``gram_words``
words ever counts. Positions are kept with the hashes, so a match can be
located in both texts.

All of it is one expression over arrays. Hashes of runs and smallest values of
windows are built by doubling: those of length 2n from two of length n.
"""

from typing import Callable, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
# A selected hash is packed with its position: 32 bits of hash, then 31 bits that fall as the position grows.
POSITION_BITS = 31
LAST = (1 << POSITION_BITS) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _paired(first: Column, second: Column, offset: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item of ``first`` with the one ``offset`` further in ``second``."""
    n = F.greatest(F.size(second) - offset, F.lit(0))
    return F.zip_with(F.slice(first, 1, n), F.slice(second, offset + 1, n), lambda a, b: join(a, b))


def _combined(items: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every run of ``length`` items: one value for each start."""

    def extend(done: Optional[Column], covered: int, power: Column, size: int) -> Column:
        # ``power`` joins runs of ``size`` items; those that the length's binary digits name make up the run.
        if length & size:
            done, covered = (power if done is None else _paired(done, power, covered, join)), covered + size
        if covered == length:
            return done
        step = lambda known: _bound(_paired(power, power, size, join), lambda p: extend(known, covered, p, size * 2))
        return step(None) if done is None else _bound(done, step)

    return _bound(items, lambda x: extend(None, 0, x, 1))


def fingerprint(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Array of the selected hashes of a text, packed with their positions, in text order.

    Words are in lower case and separated by white space. A text with fewer
    than ``gram_words`` words has one hash, of all of them; with fewer runs
    than ``window`` the smallest of all is selected. Null and texts without
    words have none.
    """
    spaced = F.trim(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", " " * 5))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")

    def grams(own: Column) -> Column:
        return F.when(F.size(own) < gram_words, F.array(F.xxhash64(own))).otherwise(
            _combined(own, gram_words, lambda a, b: F.xxhash64(a, b))
        )

    def selected(packed: Column) -> Column:
        return F.when(F.size(packed) < window, F.array(F.array_min(packed))).otherwise(
            F.array_distinct(_combined(packed, window, lambda a, b: F.least(a, b)))
        )

    def pack(h: Column, i: Column) -> Column:
        return F.shiftleft(h.bitwiseAND(F.lit(0xFFFFFFFF)), POSITION_BITS).bitwiseOR(F.lit(LAST).cast("long") - i)

    return _bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda own: F.when(F.size(own) == 0, own).otherwise(_bound(F.transform(grams(own), pack), selected)),
    )


def hashes(fingerprint: Column) -> Column:
    """The selected hashes alone, as bigint."""
    return F.transform(fingerprint, lambda x: F.shiftrightunsigned(x, POSITION_BITS))


def positions(fingerprint: Column) -> Column:
    """For each selected hash, the number of the word its run begins with, from 0."""
    return F.transform(fingerprint, lambda x: (F.lit(LAST) - x.bitwiseAND(F.lit(LAST))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have, 0 to 1; 1 for two texts without words."""
    a, b = F.array_distinct(hashes(a)), F.array_distinct(hashes(b))
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: the selected hashes in text order, 8 hex digits each, joined by spaces."""
    return F.array_join(F.transform(hashes(fingerprint), lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), " ")
