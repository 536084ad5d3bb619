"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree.

A fingerprint has 64 bits, one vote per word shingle and bit. Fingerprints
within three bits are linked, and links are followed to whole groups.

Links are found in two steps, so that their number grows with a group and not
with its square. First, fingerprints are filed under themselves and all values
one bit away. Two that differ in at most two bits meet under a value, and of
all under one value each is linked only to the smallest. The second step adds
links of three bits, but only between groups that are still apart.

That search never compares all fingerprints. A fingerprint is cut into three
segments. Three differing bits leave either one segment equal and
a second with at most one difference, or one difference in each segment. Both
cases are found by equality joins on Golay codeword indices (see ``golay``),
and each candidate pair is then verified on all 64 bits. Texts with equal
fingerprints enter the search once, however many copies there are.

Tables of fingerprints and labels grow with the corpus, so they are joined by
sorting and never broadcast, which would take the driver's memory.
"""

from itertools import permutations
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import golay
from postpulse.operators.graph import connected_components
from postpulse.sources.store import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Shingles hashed at a time, which bounds the memory that a very long text takes.
VOTE_CHUNK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for one without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A shorter text has one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, VOTE_CHUNK):
        spans = zip(starts[at:min(n, at + VOTE_CHUNK)].tolist(), ends[at:at + VOTE_CHUNK].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints as bigint (the 64 bits in two's complement)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def _segments(prints: np.ndarray) -> list:
    bits = prints.view(np.uint64)
    return [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]


def _keys(prints: np.ndarray, search: bool) -> np.ndarray:
    """Join keys of fingerprints, one row each: those filed under, or those searched.

    The key's lowest bits tell which segments it is made of.
    """
    parts = _segments(prints)
    near = [golay.nearby_codewords(p) for p in parts]
    if not search:
        near = [x[:, :1] for x in near]
    keys = []
    for tag, (equal, fuzzy) in enumerate(permutations(range(3), 2)):
        keys.append((((parts[equal][:, None] << 12) | near[fuzzy]) << 3) | tag)
    three = (near[0][:, :, None, None] << 24) | (near[1][:, None, :, None] << 12) | near[2][:, None, None, :]
    keys.append((three.reshape(len(prints), -1) << 3) | 6)
    return np.concatenate(keys, axis=1)


def _keyed(prints: DataFrame, search: bool) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for at in range(0, len(column), 4096):
                own = slice(at, at + 4096)
                keys = np.sort(_keys(column[own], search), axis=1)
                new = np.concatenate((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
                times = new.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new]), pa.array(np.repeat(column[own], times)), pa.array(np.repeat(labels[own], times))],
                    ["key", "print", "label"],
                )

    return prints.select("print", "label").mapInArrow(expand, "key long, print long, label long")


def pairs_apart(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All (a, b, label_a, label_b) of values in ``print`` that differ in at most ``max_distance`` bits and in ``label``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the segments guarantee links up to 3 differing bits")
    filed = _keyed(prints, search=False).select("key", F.col("print").alias("a"), F.col("label").alias("label_a"))
    searched = _keyed(prints, search=True).select("key", F.col("print").alias("b"), F.col("label").alias("label_b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    found = filed.join(searched.hint("merge"), "key").filter((F.col("label_a") != F.col("label_b")) & close)
    return found.select("a", "b", "label_a", "label_b")


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct values in ``print`` that differ in at most ``max_distance`` bits."""
    pairs = pairs_apart(prints.select("print", F.col("print").alias("label")), max_distance)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def links_of_two_bits(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct values in ``print`` within two bits of each other, directly or over others.

    A value has at most 64 links: one for each neighbour under which it is not the smallest.
    """
    changes = F.array(*[F.lit(change) for change in [0, *[1 << bit for bit in range(63)], -(1 << 63)]])
    near = prints.select("print", F.explode(changes).alias("change")).select(
        "print", F.col("print").bitwiseXOR(F.col("change")).alias("near")
    )
    smallest = near.select(F.col("print").alias("a"), F.min("print").over(Window.partitionBy("near")).alias("b"))
    return smallest.filter(F.col("a") != F.col("b")).distinct()


def _labelled(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (print, label) with labels that ``links`` (a, b) join replaced by their smallest."""
    joined = connected_components(links).select(F.col("node").alias("label"), F.col("label").alias("smallest"))
    return groups.join(joined.hint("merge"), "label", "left").select("print", F.coalesce("smallest", "label").alias("label"))


def linked_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(print, label) of all distinct values in ``print``; those joined by links share a label."""
    groups = prints.select("print", F.col("print").alias("label"))
    if max_distance >= 2:
        groups = stored(_labelled(groups, links_of_two_bits(prints)), "simhash_groups")
    if max_distance != 2:
        apart = pairs_apart(groups, max_distance)
        groups = _labelled(groups, apart.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
    return groups


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is the bigint form; ``component_id`` is the smallest
    doc_id that can be reached over links, the row's own included. A null or
    empty text has fingerprint 0 and is linked like any other. A null doc_id
    is no candidate for ``component_id``: a group of such rows only has null.
    Repeated rows are returned as often as they occur. Other columns of
    ``docs`` are ignored.
    """
    rows = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("print")),
        "simhash_prints",
    )
    # One row per fingerprint; partial sums leave one row per task of any large group of copies.
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    firsts = stored(distinct.join(linked_groups(distinct, max_distance).hint("merge"), "print"), "simhash_labels")
    # Stored, so that Spark can split the join below where a group holds a large share of all fingerprints.
    groups = stored(firsts.groupBy("label").agg(F.min("first_id").alias("component_id")), "simhash_components")
    by_print = firsts.join(groups.hint("merge"), "label").select("print", "component_id")
    return rows.join(by_print.hint("merge"), "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def fingerprint_hex(column: Column) -> Column:
    """A bigint fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
