"""Cheapest repair of conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Edits have whole-number costs, so the repairs
of a conversation are paths through a lattice: a node says how many turns are
dealt with and who spoke last, an arc is one edit.

The shortest path is found by auction. Every node has a price, a lower bound
of what is left to pay from there. A path grows from its start along the arc
that looks cheapest by these prices; where that arc costs more than the node's
price says, the price rises and the path draws back by a node. At the end an
arc lies on a cheapest repair only if it is tight, which means that the prices
at its ends differ by exactly its cost. Among the cheapest repairs the first
in alphabetical order is traced over tight arcs.

No conversation has to fit into one task. Turns are put in order once for the
whole table and cut into pieces of at most ``PIECE`` turns. Where a
conversation runs over several pieces, each gives its costs from every state
to every other, and these small tables are chained; then all pieces are
repaired independently.
"""

import hashlib
from functools import lru_cache
from typing import Iterator, List, Optional, Sequence, Tuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.sources.store import stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# Who spoke last. The next speaker is the assistant after a user, else a user.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
# At a conversation's end, a pair that has begun is completed by empty turns.
CLOSING = ("", INSERT * 2, INSERT, "")
END = tuple(INSERT_COST * len(turns) for turns in CLOSING)
NEVER = float("inf")
PIECE = 64
BLANK, REPEATED, OTHER_ROLE = "-", "=", "x"
SPACES = " \t\n\x0b\x0c\r"

Exits = Tuple[float, ...]


def _edits(turns: str, at: int, state: int) -> List[Tuple[str, int, int, int]]:
    """(label, cost, turns dealt with, state) of the edits possible at a node, in order of their labels."""
    speaker, after = ("a", ASSISTANT) if state == USER else ("u", USER)
    found = [(DELETE, DELETE_COST, at + 1, state), (INSERT, INSERT_COST, at, after)]
    turn = turns[at]
    if turn not in (BLANK, REPEATED):
        extra = TRUNCATED_COST if turn.isupper() else 0
        if turn.lower() == speaker:
            found.append((KEEP, extra, at + 1, after))
        elif turn.lower() == "s" and state == NOBODY:
            found.append((KEEP, extra, at + 1, SYSTEM))
        found.append((REROLE, REROLE_COST + extra, at + 1, after))
    return found


class Lattice:
    """Repairs of some turns in a row; ``exits`` is what remains to pay after them, by state.

    A turn is given by its role's initial (``x`` for other roles), in upper
    case if it is cut off, or by the mark of a blank or repeated turn.
    """

    def __init__(self, turns: str, exits: Exits):
        self.goal = 4 * (len(turns) + 1)
        self.arcs = [
            [(label, cost, 4 * to + state_to) for label, cost, to, state_to in _edits(turns, at, state)]
            for at in range(len(turns)) for state in STATES
        ]
        self.arcs += [[("", exits[state], self.goal)] if exits[state] < NEVER else [] for state in STATES]
        # Arcs to where no way leads to the goal are left out, or an auction would raise prices there for ever.
        self.prices = [NEVER] * self.goal + [0]
        for first in range(self.goal - 4, -1, -4):
            # Inserted turns lead from one state to another, so each column is looked at until nothing changes.
            for node in [*range(first, first + 4)] * 3:
                if any(self.prices[to] == 0 for _, _, to in self.arcs[node]):
                    self.prices[node] = 0
        self.arcs = [[arc for arc in arcs if self.prices[arc[2]] == 0] for arcs in self.arcs]

    def cost(self, start: int) -> float:
        """Least cost from a state before the first turn, by auction; prices stay valid for further starts."""
        prices, path = self.prices, [start]
        while path[-1] != self.goal and prices[start] < NEVER:
            node = path[-1]
            least, nearest = min([(cost + prices[to], to) for _, cost, to in self.arcs[node]])
            if least > prices[node]:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(nearest)
        return prices[start]

    def trace(self, start: int) -> Tuple[str, int]:
        """Labels of the alphabetically first cheapest repair, and the state it ends in. ``cost(start)`` comes first."""
        dead, path = set(), [(start, "")]
        while path[-1][0] != self.goal:
            node = path[-1][0]
            tight = [
                (to, label) for label, cost, to in self.arcs[node]
                if to not in dead and self.prices[node] == cost + self.prices[to]
            ]
            if tight:
                path.append(tight[0])
            else:
                dead.add(node)
                path.pop()
        return "".join(label for _, label in path), path[-2][0] % 4


@lru_cache(maxsize=1 << 16)
def repairs(turns: str, exits: Exits, starts: Sequence[int] = STATES) -> List[Tuple[str, int, int]]:
    """(labels, end state, cost) of the repair from each start; costs don't include what remains after the turns."""
    lattice = Lattice(turns, exits)
    costs = [lattice.cost(start) for start in starts]
    traced = [lattice.trace(start) for start in starts]
    return [(labels, state, int(cost - exits[state])) for cost, (labels, state) in zip(costs, traced)]


@lru_cache(maxsize=1 << 12)
def crossing_costs(turns: str) -> List[List[float]]:
    """Least costs over the turns, by start and by end state."""
    by_end = []
    for end in STATES:
        lattice = Lattice(turns, tuple(0 if state == end else NEVER for state in STATES))
        by_end.append([lattice.cost(start) for start in STATES])
    return [list(costs) for costs in zip(*by_end)]


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _faults(turns: str, initials: Sequence[str]) -> List[int]:
    """Blank, repeated and truncated turns, and neighbours out of order."""
    return [
        turns.count(BLANK), turns.count(REPEATED), sum(turn.isupper() for turn in turns),
        sum(not _legal(a, b) for a, b in zip(initials, initials[1:])),
    ]


PIECES = "conv_id long, place long, turns string, initials array<string>, whole boolean"
REPAIRED = "conv_id long, place long, edits string, cost long, blank long, duplicate long, truncated long, illegal long"


def _batch(rows: List[tuple], names: str, kinds: Sequence[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names.split())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring turns into pieces of one conversation each; only inner ones are surely whole."""
    for batch in batches:
        out = []
        for stretch in batch.column(0).to_pylist():
            first = 0
            for i in range(1, len(stretch) + 1):
                if i == len(stretch) or stretch[i]["conv_id"] != stretch[first]["conv_id"]:
                    run = stretch[first:i]
                    out.append((
                        run[0]["conv_id"], run[0]["place"], "".join(t["turn"] for t in run), [t["initial"] for t in run],
                        0 < first and i < len(stretch),
                    ))
                    first = i
        yield _batch(
            out, "conv_id place turns initials whole", [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.bool_()]
        )


def _repaired_batch(rows: List[tuple]) -> pa.RecordBatch:
    names = "conv_id place edits cost blank duplicate truncated illegal"
    return _batch(rows, names, [pa.int64(), pa.int64(), pa.string()] + [pa.int64()] * 5)


def _repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, place, turns, initials in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            (edits, state, cost), = repairs(turns, END, (NOBODY,))
            rows.append((conv_id, place, edits + CLOSING[state], cost + END[state], *_faults(turns, initials)))
        yield _repaired_batch(rows)


def _with_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.float64())
    for batch in batches:
        costs = [sum(crossing_costs(turns), []) for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, kind)], [*batch.schema.names, "crossing"])


def _with_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains to pay after each piece. Pieces come conversation by conversation, the last one first."""
    current, remains, started = None, END, False
    for batch in batches:
        exits = []
        for conv_id, crossing in zip(batch.column("conv_id").to_pylist(), batch.column("crossing").to_pylist()):
            if not started or conv_id != current:
                current, remains, started = conv_id, END, True
            exits.append(remains)
            remains = tuple(min(crossing[4 * start + end] + exits[-1][end] for end in STATES) for start in STATES)
        kept = batch.select(["conv_id", "place", "turns", "initials"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(exits, pa.list_(pa.float64()))], [*kept.schema.names, "exits"])


def _repair_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repair of each piece from every state in which it may start."""
    for batch in batches:
        found = [
            repairs(turns, tuple(int(cost) for cost in exits))
            for turns, exits in zip(batch.column("turns").to_pylist(), batch.column("exits").to_pylist())
        ]
        columns = [[[option[i] for option in options] for options in found] for i in range(3)]
        kinds = [pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        kept = batch.select(["conv_id", "place", "turns", "initials"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *[pa.array(c, kind) for c, kind in zip(columns, kinds)]], [*kept.schema.names, "edits", "ends", "costs"]
        )


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose each piece's repair by the state before it. Pieces come conversation by conversation, in order."""
    held, state, last = None, NOBODY, None

    def closed(piece: tuple) -> tuple:
        conv_id, place, edits, cost, *faults = piece
        return (conv_id, place, edits + CLOSING[state], cost + END[state], *faults)

    for batch in batches:
        rows = []
        for conv_id, place, turns, initials, edits, ends, costs in zip(*[c.to_pylist() for c in batch.columns]):
            faults = _faults(turns, initials)
            if held is not None and held[0] == conv_id:
                rows.append(held)
                faults[3] += not _legal(last, initials[0])
            else:
                if held is not None:
                    rows.append(closed(held))
                state = NOBODY
            held = (conv_id, place, edits[state], costs[state], *faults)
            state, last = ends[state], initials[-1]
        yield _repaired_batch(rows)
    if held is not None:
        yield _repaired_batch([closed(held)])


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )


# Order of a conversation's turns. Turns under one number are told apart by what they hold.
ORDER = ["conv_id", "turn", "role", "digest"]


def cheapest_repairs(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``conversations`` (conv_id, turn, role, text), in pieces.

    Returns (conv_id, place, edits, cost, blank, duplicate, truncated,
    illegal), stored. ``edits`` has one letter for each edit: K keeps a turn,
    R gives it to the user or assistant, D deletes it, I inserts an empty one.
    A conversation's pieces follow by ``place``; ``repair_report`` puts them
    together. A turn without text or with white space only is blank, one whose
    role and text came before is a duplicate, one that doesn't end in a full
    stop, exclamation or question mark is truncated; only the first fault
    counts. ``illegal`` counts neighbours whose roles can't follow each other.

    Turns are taken by number, null first; those with the same number by role
    and a digest of their text. A null conv_id is a conversation like others,
    a null role or text is empty. Other columns are ignored.
    """
    turns = _turns(conversations)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    light = turns.select(
        "conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("truncated"), F.monotonically_increasing_id().alias("copy"),
    )
    # The copy's number parts even equal turns, so one conversation may spread over partitions.
    placed = stored(
        light.repartitionByRange(*ORDER, "copy").sortWithinPartitions(*ORDER).drop("copy")
        .withColumn("place", F.monotonically_increasing_id()),
        "turns_in_order",
    )
    first = placed.filter(~F.col("blank")).groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new")
    )
    initial = F.left("role", F.lit(1))
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    marked = placed.join(first, "place", "left").select(
        "place", "conv_id", initial.alias("initial"),
        F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), REPEATED).when(F.col("truncated"), F.upper(sign)).otherwise(sign).alias("turn"),
    )
    stretches = marked.groupBy(F.floor(F.col("place") / PIECE).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("place", "conv_id", "initial", "turn"))).alias("turns")
    )
    pieces = stored(stretches.select("turns").mapInArrow(_cut, PIECES), "conversation_pieces")
    whole = pieces.filter("whole").mapInArrow(_repair_whole, REPAIRED)
    parts = "conv_id long, place long, turns string, initials array<string>"
    chained = (
        pieces.filter(~F.col("whole")).mapInArrow(_with_crossings, PIECES + ", crossing array<double>")
        .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(_with_exits, parts + ", exits array<double>")
        .repartition("place").mapInArrow(_repair_pieces, parts + ", edits array<string>, ends array<long>, costs array<long>")
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_join_pieces, REPAIRED)
    )
    return stored(whole.unionByName(chained), "conversation_repairs")


def repair_report(conversations: DataFrame, repaired: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row for each conversation.

    ``gaps`` is how many turn numbers are missing between the first and the
    last, ``audit`` the letters of all edits.
    """
    numbers = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"))
    gaps = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    edits = F.sort_array(F.collect_list(F.struct("place", "edits")))
    audits = repaired.groupBy(F.col("conv_id").alias("id")).agg(*sums, F.array_join(edits["edits"], "").alias("audit"))
    return gaps.join(audits, gaps["conv_id"].eqNullSafe(audits["id"])).drop("id")


TURNS = "conv_id long, number long, edit string, role string, text string"


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. For each conversation its edits come first, piece by piece, and then its turns in order."""
    current, started, state = None, False, NOBODY
    edits, at, number = [], 0, 0
    out = []

    def speak(edit: str, role: str, text: str) -> None:
        nonlocal state, number
        speaker, after = ("assistant", ASSISTANT) if state == USER else ("user", USER)
        if edit == KEEP and role[:1] == "s":
            after = SYSTEM
        out.append((current, number, edit, role if edit == KEEP else speaker, text))
        state, number = after, number + 1

    def insert() -> None:
        nonlocal at
        while at < len(edits) and edits[at] == INSERT:
            speak(INSERT, "", "")
            at += 1

    for batch in batches:
        for conv_id, piece, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if not started or conv_id != current:
                insert()
                current, started, state = conv_id, True, NOBODY
                edits, at, number = "", 0, 0
            if piece is not None:
                edits += piece
                continue
            insert()
            if edits[at] != DELETE:
                speak(edits[at], role, text)
            at += 1
        yield _turn_batch(out)
        out.clear()
    insert()
    yield _turn_batch(out)


def _turn_batch(rows: List[tuple]) -> pa.RecordBatch:
    return _batch(rows, "conv_id number edit role text", [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])


def repaired_turns(conversations: DataFrame, repaired: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, number, edit, role, text), numbered from 0 in their new order.

    Each partition holds whole conversations, turn after turn. A conversation
    repaired to nothing has no rows.
    """
    none = F.lit(None).cast("string")
    edits = repaired.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("digest"), none.alias("text"),
        "place", "edits",
    )
    turns = _turns(conversations).select(
        "conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), "text", F.lit(None).cast("long").alias("place"), none.alias("edits")
    )
    return (
        edits.unionByName(turns).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("edits").isNull(), "place", *ORDER[1:])
        .select("conv_id", "edits", "role", "text").mapInArrow(_apply_edits, TURNS)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text`` in UTF-8, for turns as ``repaired_turns`` gives them.

    Texts are read one after another, so a conversation may be of any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None  # type: Optional[int], Optional[object]
        kinds = [pa.int64(), pa.string()]
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(out, "conv_id sha256", kinds)
        if digest is not None:
            yield _batch([(current, digest.hexdigest())], "conv_id sha256", kinds)

    return turns.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
