"""Packing documents into fixed-length token sequences that all hold the corpus's mixture of sources.

Every source is a queue of its documents' tokens, served by deficit round
robin. In each round, one sequence's worth of tokens, a source earns credit in
proportion to its tokens, and it is served in turns of ``turn_tokens`` as soon
as its credit covers one. What a source is still owed is carried into the next
round, so over any stretch of sequences its share is right to within one turn,
and all queues end together.

A source's credit after a given round has a closed form, and with it the place
of any turn in the whole output. So tasks pack their documents on their own:
all they need is each source's number of tokens, and how many of them lie in
earlier partitions. Nothing is sorted, and no task sees a whole queue.

Sequences are filled to the last token. The final rest is laid out in
sequences of falling powers of two, which need no padding either.
"""

import json
import re
import zlib
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from typing import Callable, Iterator, List, Sequence, Tuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.store import stored

SEQUENCE_TOKENS = 2048
TURN_TOKENS = 256
END_ID = 1
# Documents read, and bytes of ids returned, at a time: a task holds several copies of both.
INPUT_ROWS, OUTPUT_BYTES = 500, 4 << 20
# Byte-level vocabularies split a text into words and runs of white space. The last character of a run belongs
# to the word behind it, so such runs are cut there first, which spares the pattern a slow look-ahead.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN_END = re.compile(rf"(?<=[{WHITE}])(?=[{WHITE}][^{WHITE}])")


def _byte_of() -> dict:
    """Byte by the character that stands for it in byte-level vocabularies: itself if printable, else one from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(tokenizer_json: str) -> Callable[[str], List[int]]:
    """Function from a text to its ids by a ``tokenizers`` file, given as that file's content.

    Plain byte-level BPE runs on tiktoken, several times as fast with equal
    ids. Texts that name a special token, and files of any other kind, go
    through ``tokenizers`` itself.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)

    @lru_cache(maxsize=1)
    def library():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(tokenizer_json)

    def by_library(text: str) -> List[int]:
        return library().encode(text, add_special_tokens=False).ids

    before = spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or not plain:
        return by_library
    special, byte = [t["content"] for t in spec["added_tokens"]], _byte_of()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> List[int]:
        if any(s in text for s in special):
            return by_library(text)
        return [i for part in RUN_END.split(text) for i in words.encode_ordinary(part)] if RUN_END.search(text) else words.encode_ordinary(text)

    return encode


def id_type(tokenizer_json: str) -> str:
    """The narrowest type that holds the vocabulary's ids."""
    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    return "<u2" if len(vocab) + len(spec.get("added_tokens") or []) <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, source, part, start, n, ids) of every row: its ids, closed by ``end_id``, as little-endian bytes.

    ``start`` counts the ids of the same source before it in its partition
    ``part``. Ids take ``id_type(tokenizer_json)`` each.
    """
    shared, kind = docs.sparkSession.sparkContext.broadcast(tokenizer_json), id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, queued = encoder(shared.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, size = [], 0
            for doc_id, source, text in zip(*(batch.column(i) for i in range(3))):
                doc_id, source = doc_id.as_py(), source.as_py()
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype=kind)
                start = queued.get(source, 0)
                queued[source] = start + len(ids)
                rows.append((doc_id, source, part, start, len(ids), ids.tobytes()))
                size += ids.nbytes
                if size > OUTPUT_BYTES:
                    yield _record(rows)
                    rows, size = [], 0
            if rows:
                yield _record(rows)

    def _record(rows: List[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "source", "part", "start", "n", "ids"]
        )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")
    ).mapInArrow(run, "doc_id long, source string, part long, start long, n long, ids binary")


class Schedule:
    """Where each source's tokens go, from nothing but the sources' totals."""

    def __init__(self, totals: Sequence[int], sequence_tokens: int = SEQUENCE_TOKENS, turn_tokens: int = TURN_TOKENS):
        self.totals = np.array(totals, dtype=np.int64)
        self.length, self.turn = sequence_tokens, turn_tokens
        self.tokens = int(self.totals.sum())
        self.rounds = max(1, -(-self.tokens // sequence_tokens))
        # Turns earned by a round; the first credits are staggered, or equal sources would all fall due at once.
        self.rate = self.totals / (self.rounds * turn_tokens)
        self.head = np.arange(len(self.totals)) / max(1, len(self.totals))
        rest = self.tokens % sequence_tokens
        sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        self.tail = list(accumulate(sizes, initial=self.tokens - rest))

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens served of each source (columns) after so many rounds (rows)."""
        turns = np.floor(rounds[:, None] * self.rate + self.head).astype(np.int64)
        return np.where(rounds[:, None] >= self.rounds, self.totals, np.minimum(turns * self.turn, self.totals))

    def place(self, source: int, turns: np.ndarray) -> np.ndarray:
        """Place in the output of the first token of each of the source's turns."""
        first, own = turns * self.turn, slice(source, source + 1)
        due = np.ceil((turns + 1 - self.head[source]) / self.rate[source]).astype(np.int64).clip(1, self.rounds)

        def done(rounds: np.ndarray) -> np.ndarray:
            turned = np.floor(rounds * self.rate[source] + self.head[source]).astype(np.int64) * self.turn
            return np.where(rounds >= self.rounds, self.totals[own], np.minimum(turned, self.totals[own]))

        # The division may be off by one round; the credits themselves decide.
        while (late := (done(due - 1) > first) & (due > 1)).any():
            due = due - late
        while (early := done(due) <= first).any():
            due = due + early
        before, after = self.served(due - 1), self.served(due)
        return before.sum(axis=1) + (after - before)[:, :source].sum(axis=1) + first - before[:, source]

    def sequence(self, at: int) -> Tuple[int, int, int]:
        """Sequence, offset there, and room up to its end, of a place in the output."""
        full, rest = divmod(at, self.length)
        if at < self.tail[0]:
            return full, rest, self.length - rest
        k = bisect_right(self.tail, at) - 1
        return self.tail[0] // self.length + k, at - self.tail[k], self.tail[k + 1] - at

    def pieces(self, source: int, start: int, n: int) -> List[Tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces of a document that holds the source's tokens from ``start`` on."""
        turns = np.arange(start // self.turn, (start + n - 1) // self.turn + 1)
        begin = np.maximum(turns * self.turn, start)
        end = np.minimum((turns + 1) * self.turn, start + n)
        at = self.place(source, turns) + begin - turns * self.turn
        # Turns that follow each other in the output are one run.
        new = np.concatenate(([True], at[1:] != at[:-1] + (end - begin)[:-1]))
        runs = zip(begin[new].tolist(), np.append(begin[new][1:], start + n).tolist(), at[new].tolist())
        out = []
        for a, b, place in runs:
            while a < b:
                sequence, offset, room = self.sequence(place)
                length = min(b - a, room)
                out.append((a - start, length, sequence, offset))
                a, place = a + length, place + length
        return out


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary"


def _pieces(rows: List[tuple]) -> pa.RecordBatch:
    kinds, names = [*[pa.int64()] * 7, pa.string(), pa.binary()], [x.split()[0] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    turn_tokens: int = TURN_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text, source), each with its place in a sequence.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, source, ids): ``start`` and ``doc_tokens`` count the document's
    ids, ``ids`` are the piece's, 32-bit little-endian (null without
    ``with_ids``). Null and empty texts have ``end_id`` alone. A null source is
    a queue of its own. Rows with null or repeated doc_ids are packed like
    others. No rows give no pieces. Other columns of ``docs`` are ignored.
    """
    tokens = stored(tokenize(docs, tokenizer_json, end_id), "packing_tokens", INPUT_ROWS)
    by_part = tokens.groupBy("source", "part").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("source").orderBy("part")
    before = by_part.select("source", "part", (F.sum("held").over(earlier) - F.col("held")).alias("before"))
    # The mixture's definition: one total for each source.
    totals = [(r.source, r.n) for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    place = {source: i for i, (source, _) in enumerate(totals)}
    sizes, kind = [n for _, n in totals], id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(sizes, sequence_tokens, turn_tokens)
        for batch in batches:
            rows, size = [], 0
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for doc_id, source, start, n, ids in zip(*columns, batch.column(4)):
                view = memoryview(np.frombuffer(ids.as_buffer(), kind).astype("<u4").tobytes())
                for a, length, sequence, offset in schedule.pieces(place[source], start, n):
                    own = view[4 * a:4 * (a + length)]
                    rows.append((doc_id, a, length, zlib.crc32(own), n, sequence, offset, source, bytes(own) if with_ids else None))
                size += len(view)
                if size > OUTPUT_BYTES:
                    yield _pieces(rows)
                    rows, size = [], 0
            if rows:
                yield _pieces(rows)

    own = tokens.alias("t").join(
        before.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")) & (F.col("t.part") == F.col("b.part"))
    )
    return own.select("doc_id", "t.source", (F.col("start") + F.col("before")).alias("start"), "n", "ids").mapInArrow(run, PIECES)
