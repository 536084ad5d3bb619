"""Conversation repair against plain dynamic programming. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from postpulse.llm import dialogue_repair as repair

SPACES = " \t\n\x0b\x0c\r"


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).hexdigest())


def plain_repair(rows):
    """Report and repaired turns of one conversation, from (turn, role, text)."""
    rows = [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=order)]
    flaws, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACES)
        flaws.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, last, inserted=0):
        wanted = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, label, to, said, turn=()):
            total, labels, turns = best(*to)
            found.append((cost + total, label + labels, turn + turns))

        if inserted < 2:
            add(3, "I", (i, wanted[0], inserted + 1), None, ((wanted, ""),))
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", (i + 1, last), None)
            if flaws[i] in ("", "truncated"):
                extra = 3 if flaws[i] else 0
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    add(extra, "K", (i + 1, role[0]), None, ((role, text),))
                add(3 + extra, "R", (i + 1, wanted[0]), None, ((wanted, text),))
        return min(found) if found else (10**9, "", ())

    for i in range(len(rows), -1, -1):
        for last in ("u", "a", "s", ""):
            best(i, last)
    cost, audit, turns = best(0, "")
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, flaws.count("blank"), flaws.count("duplicate"), flaws.count("truncated"), illegal, cost, audit), turns


def check(spark, rows):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "conv_id long, turn long, role string, text string, place int, edits string")
    table = table.repartition(5)
    repaired = repair.cheapest_repairs(table)
    report = {r[0]: tuple(r)[1:] for r in repair.repair_report(table, repaired).collect()}
    turns = repair.repaired_turns(table, repaired)
    said = {}
    for r in sorted(turns.collect(), key=lambda r: r.number):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = dict(map(tuple, repair.transcript_digests(turns).collect()))
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(tuple(row))
    assert set(report) == set(by_id)
    for conv_id, own in by_id.items():
        want, turns = plain_repair(own)
        assert report[conv_id] == want, conv_id
        assert said.get(conv_id, []) == list(turns), conv_id
        if turns:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()
        else:
            assert conv_id not in digests


def made_up(rng, conv_id, n):
    roles = ["system"] + ["user", "assistant"] * n
    rows = []
    for turn in range(n):
        role = rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.2 else roles[turn + rng.randint(0, 1)]
        text = rng.choice(["", " \t", None, "cut off", "Same.", f"Said {turn}.", f"Said {turn}!  ", f"open {turn}", "…?"])
        rows.append((conv_id, rng.choice([turn, turn, turn, turn // 2, None]), role, text))
    return rows


def test_repairs_match_dynamic_programming(spark):
    rng = random.Random(4)
    rows = [row for conv_id in range(300) for row in made_up(rng, conv_id, rng.randint(1, 9))]
    rows += made_up(rng, None, 6) + [rows[0]] * 3
    rng.shuffle(rows)
    check(spark, rows)


@pytest.mark.parametrize("piece", [3, 64])
def test_conversations_over_many_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = random.Random(piece)
    check(spark, [row for conv_id, n in enumerate([200, 1, 2, 90, 3, 150]) for row in made_up(rng, conv_id, n)])


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."), (2, 5, "user", "Oh!"), (2, 6, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = repair.repair_report(table, repair.cheapest_repairs(table)).orderBy("conv_id").collect()
    assert [tuple(r) for r in report] == [(1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 0, 0, 0, 0, 0, 0, "KK")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = repair.cheapest_repairs(none)
    assert repair.repair_report(none, repaired).count() == 0
    assert repair.transcript_digests(repair.repaired_turns(none, repaired)).count() == 0


def test_unreachable_states_cost_infinitely_much():
    costs = repair.crossing_costs("ua")
    assert costs[repair.USER][repair.SYSTEM] == repair.NEVER and costs[repair.NOBODY][repair.ASSISTANT] == 0
    assert costs[repair.NOBODY][repair.NOBODY] == 8
