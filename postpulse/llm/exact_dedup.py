"""Exact duplicates by radix tries over whole texts.

Texts are inserted byte by byte into compressed radix tries, so equality is
decided on the texts themselves and not on their hashes; a terminal node
holds the text's owner, the document that stays. Each input partition first
fills a trie of its own, which leaves one row per distinct text and partition
of even the largest group of copies. Those rows are dealt out by length and
content hash, and a trie per length and hash unites them.

A trie that outgrows its memory budget hands on its largest subtree and goes
on without it. A text that comes back later starts a new terminal, and both
meet again in the second step.
"""

import hashlib
from typing import Iterator, List, Optional

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.sources.store import stored

TRIE_BYTES = 64 << 20
# What a node takes beside its label: object, child table, owner.
NODE_BYTES = 400


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class Node:
    """An edge's label with the node below it; ``owner`` is set where a text ends."""

    __slots__ = ("label", "below", "owner")

    def __init__(self, label: bytes, owner: Optional[list] = None):
        self.label, self.below, self.owner = label, {}, owner


class RadixTrie:
    """Texts to owners ``[key, document id, rows]``; the largest document id owns a text.

    ``held`` is about the memory in bytes that the trie takes.
    """

    def __init__(self):
        self.root = Node(b"")
        self.held = 0

    def add(self, text: bytes, key: int, doc_id: Optional[int], rows: int = 1) -> int:
        """Insert a text and return the key of its terminal, which the first insert gives."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.held += len(child.label) + NODE_BYTES
            elif not text.startswith(child.label, at):
                n = _shared(child.label, text[at:at + len(child.label)])
                upper = node.below[text[at]] = Node(child.label[:n])
                self.held += NODE_BYTES
                child.label = child.label[n:]
                upper.below[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        if node.owner is None:
            node.owner = [key, doc_id, rows]
        else:
            if doc_id is not None and (node.owner[1] is None or doc_id > node.owner[1]):
                node.owner[1] = doc_id
            node.owner[2] += rows
        return node.owner[0]

    def take(self, top: Optional[Node] = None) -> Iterator[tuple]:
        """(text, owner) of all texts, or of those below ``top``, a child of the root; they leave the trie."""
        if top is None:
            todo, self.root, self.held = [(b"", self.root)], Node(b""), 0
        else:
            todo = [(b"", self.root.below.pop(top.label[0]))]
        while todo:
            prefix, node = todo.pop()
            text = prefix + node.label
            if top is not None:
                self.held -= len(node.label) + NODE_BYTES
            if node.owner is not None:
                yield text, node.owner
            todo.extend((text, child) for child in node.below.values())

    def largest(self) -> Node:
        """The root's child that holds most bytes."""

        def weight(node: Node) -> int:
            total, todo = 0, [node]
            while todo:
                x = todo.pop()
                total += len(x.label) + NODE_BYTES
                todo.extend(x.below.values())
            return total

        return max(self.root.below.values(), key=weight)


LOCAL = "member long, doc_id long, copies long, text binary"


def _local_owners(trie_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, next_key = RadixTrie(), TaskContext.get().partitionId() << 33

        def terminals(found) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for text, (key, doc_id, copies) in found:
                rows.append((key, doc_id, copies, text))
                size += len(text)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

        for batch in batches:
            ids, members = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1)):
                raw = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower()
                members.append(trie.add(raw, next_key, doc_id))
                next_key += 1
                if trie.held > trie_bytes and len(trie.root.below) > 0:
                    yield from terminals(trie.take(trie.largest()))
            none = [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(members, pa.int64()), pa.array(ids, pa.int64()), pa.array(none, pa.int64()), pa.array(none, pa.binary())],
                ["member", "doc_id", "copies", "text"],
            )
        yield from terminals(trie.take())

    return run


def _batch(rows: List[tuple]) -> pa.RecordBatch:
    key, doc_id, copies, text = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(copies, pa.int64()), pa.array(text, pa.binary())],
        ["member", "doc_id", "copies", "text"],
    )


OWNERS = "member long, keep_id long, group_size long, text_sha256 string"


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of each (length, hash) partition, whose rows come one after another."""
    trie, current, waiting = RadixTrie(), None, []

    def settled() -> List[tuple]:
        owners = {owner[0]: (owner[1], owner[2], hashlib.sha256(text).hexdigest()) for text, owner in trie.take()}
        return [(member, *owners[key]) for member, key in waiting]

    def out(rows: List[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["member", "keep_id", "group_size", "text_sha256"],
        )

    done = []
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(5)]
        for member, doc_id, copies, text, group in zip(*columns):
            here = (len(text), group)
            if here != current:
                done += settled()
                waiting, current = [], here
            waiting.append((member, trie.add(text, member, doc_id, copies)))
        if len(done) >= 10_000:
            yield out(done)
            done = []
    done += settled()
    if done:
        yield out(done)


def exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they agree byte by byte after A-Z is put in lower
    case; null counts as empty. Of equal texts the largest doc_id stays, and a
    null doc_id only where there is no other. Rows repeated under one doc_id
    count in ``group_size`` and are kept or dropped alike. Other columns of
    ``docs`` are ignored.
    """
    local = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_local_owners(trie_bytes), LOCAL),
        "exact_duplicates",
    )
    content = F.xxhash64("text")
    owners = (
        local.filter(F.col("copies").isNotNull()).withColumn("content", content)
        .repartition(F.length("text"), "content").sortWithinPartitions(F.length("text"), "content")
        .mapInArrow(_unite, OWNERS)
    )
    return local.filter(F.col("copies").isNull()).select("member", "doc_id").join(owners, "member").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
