"""Mixing sources to target weights with exact quotas per output shard.

Each source's documents are dealt into blocks of about ``block_words`` words.
A source meets its target by whole passes over its documents and one partial
pass, all measured in words. The plan is exact to the word; the mixture itself
takes the document at the pass's end whole or not at all. The drawn blocks of all sources are then split
among output shards by a tree: every node draws, without replacement, how
many blocks of each source go to its left half, which is a multivariate
hypergeometric draw. Its seed is the node's number, so any task finds its own
leaf from the root alone and all agree on the shares. A shard takes its
blocks from the source's permuted list, disjoint from all others, and orders
the documents within it at random.

Only the list of sources passes through the driver: the mixture's definition,
which does not grow with the documents.
"""

from typing import Iterator, List, Optional, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
# Words of the whole mixture, and of one source at most, as multiples of what there is.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 200_000
SHARD_WORDS = 5_000_000
WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    # Each word becomes one character, together with the white space around it.
    marks = F.regexp_replace(text, rf"{SPACE}*{WORD}{SPACE}*", "x")
    return F.when(text.rlike(WORD), F.length(marks)).otherwise(0).cast("long")


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float = MAX_REPEATS
) -> List[float]:
    """Words to take of each source: shares of ``total`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared among the rest by weight again.
    """
    targets = [0.0] * len(sizes)
    free, left = [i for i, size in enumerate(sizes) if size > 0], float(total)
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] >= max_repeats * sizes[i]]
        for i in full or free:
            targets[i] = max_repeats * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def shard_quotas(shard: int, shards: int, blocks: Sequence[int], seed: int) -> List[tuple]:
    """(first, count) of each source's drawn blocks that fall to ``shard``, by descent from the tree's root."""
    low, high, counts = 0, shards, np.array(blocks, dtype=np.int64)
    first = np.zeros(len(counts), dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        node = np.random.default_rng([seed, low, high])
        size = int(round(int(counts.sum()) * (middle - low) / (high - low)))
        left = node.multivariate_hypergeometric(counts, size, method="marginals") if counts.sum() < 10**9 else _spread(counts, size)
        if shard < middle:
            high, counts = middle, left
        else:
            low, first, counts = middle, first + left, counts - left
    return list(zip(first.tolist(), counts.tolist()))


def _spread(counts: np.ndarray, size: int) -> np.ndarray:
    """Expected shares, for block counts beyond the sampler's range, where chance hardly moves them."""
    exact = counts * (size / counts.sum())
    taken = np.floor(exact).astype(np.int64)
    taken[np.argsort(taken - exact, kind="stable")[: size - int(taken.sum())]] += 1
    return taken


def mixture_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    carry: Optional[Column] = None,
) -> DataFrame:
    """What the mixture takes of every row of ``docs`` (doc_id, text, source).

    Returns (doc_id, size, source_size, target, placements, row): ``size`` in
    words, the source's size and target, and one placement (shard, words) for
    each time the row is taken, ``words`` of it each time. ``row`` holds
    ``carry``, null by default. Sources are ordered by code point with null
    last and weigh ``weights`` in turn; a null source is one of its own.
    Documents without words are placed once with 0 words, or not at all if
    their source's last pass ends before them. Null and repeated doc_ids are
    rows like others, and reruns place equal rows alike.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), (F.lit(None) if carry is None else carry).alias("row"),
        # Rows without an id are dealt by their text, or all of them would share a block.
        F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit(seed)).alias("mixed"),
    )
    found = [(r.source, r.size) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    found.sort(key=lambda x: (x[0] is None, (x[0] or "").encode("utf-8", "surrogatepass")))
    sizes = [size for _, size in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], total_share * sum(sizes), max_repeats)
    # Blocks are sets of documents; each pass draws all of them once.
    per_pass = [max(1, -(-size // block_words)) for size in sizes]
    passes = [max(1, int(np.ceil(t / s))) if s else 1 for s, t in zip(sizes, targets)]
    drawn = [n * p for n, p in zip(per_pass, passes)]
    shards = max(1, round(sum(targets) / shard_words))
    sources = spark.createDataFrame(
        [(i, name, size, target, n, p) for i, ((name, size), target, n, p) in enumerate(zip(found, targets, per_pass, passes))],
        "s int, name string, source_size long, target double, n_blocks long, passes long",
    )

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                share = [(s, first + k, shard) for s, (first, n) in enumerate(shard_quotas(shard, shards, drawn, seed)) for k in range(n)]
                if share:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*share)], ["s", "draw", "shard"])

    # The permuted list of a source's draws: every pass goes over its blocks in a new order.
    order = Window.partitionBy("s", "pass").orderBy(F.xxhash64("s", "pass", "block", F.lit(seed)), "block")
    draws = (
        sources.select("s", "n_blocks", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("pass"))
        .select("s", "pass", "n_blocks", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))
        .withColumn("draw", F.col("pass") * F.col("n_blocks") + F.row_number().over(order) - 1)
        .join(spark.range(shards).mapInArrow(leaves, "s long, draw long, shard long"), ["s", "draw"])
        .groupBy("s", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("shards"))
    )

    dealt = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "block", F.pmod("mixed", F.col("n_blocks"))
    )
    by_block = dealt.groupBy("s", "block").agg(F.sum("size").alias("words")).select(
        "s", "block",
        (F.sum("words").over(Window.partitionBy("s").orderBy("block")) - F.col("words")).alias("before"),
    )
    inside = Window.partitionBy("s", "block").orderBy("mixed", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # Place of the document's first word in its source; a pass takes it up to the words left for that pass.
    start = F.col("before") + F.sum("size").over(inside) - F.col("size")

    def placement(part: Column) -> Column:
        left = F.round(F.col("target") - F.col("source_size") * part["pass"]).cast("long") - F.col("start")
        return F.struct(
            part["shard"].alias("shard"),
            F.greatest(F.lit(0), F.least(F.col("size"), left)).alias("words"),
            (left >= 0).alias("reached"),
        )

    return (
        dealt.join(by_block, ["s", "block"]).join(draws, ["s", "block"]).withColumn("start", start)
        .withColumn("placements", F.transform("shards", placement))
        .withColumn("placements", F.filter("placements", lambda p: (p["words"] > 0) | ((F.col("size") == 0) & p["reached"])))
        .select("doc_id", "size", "source_size", "target", "placements", "row")
    )


def mix_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixture itself: the rows of ``docs`` as often as it takes them, shuffled within their shards.

    All columns are kept under their names, and every text stays whole: where
    a source's last pass ends inside a document, the document is taken if more
    than half of it was due. ``options`` are those of ``mixture_plan``.
    """
    plan = mixture_plan(docs, seed=seed, carry=F.struct(*[F.col(f"`{c}`") for c in docs.columns]), **options)
    due = F.filter("placements", lambda place: 2 * place["words"] >= F.col("size"))
    taken = plan.select("row", F.posexplode(due).alias("time", "place")).select(
        "row", F.col("place")["shard"].alias("shard"), F.xxhash64(F.col("row")["doc_id"], "time", F.lit(seed)).alias("at")
    )
    return taken.repartition("shard").sortWithinPartitions("shard", "at").select(*[F.col("row")[c].alias(c) for c in docs.columns])
