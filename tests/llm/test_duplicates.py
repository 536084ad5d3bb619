"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import xxhash
from pyspark.sql import functions as F

from postpulse.llm import exact_dedup, golay, simhash
from postpulse.operators import graph
from postpulse.sources.store import stored


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance=3):
    ids = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance and ids[j] < ids[i]:
                    ids[i], changed = ids[j], True
    return ids


def test_golay_balls_cover_each_vector_once():
    vectors = np.arange(0, 1 << 23, 997)
    near = golay.PATTERNS[golay.syndrome(vectors)]
    weights = np.bitwise_count(near)
    assert (golay.syndrome(vectors ^ near[:, 0]) == 0).all() and weights.max() == 4 and weights[:, 0].max() == 3


def test_vectors_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 1 << 23, 5000)
    y = x ^ (1 << rng.integers(0, 23, 5000))
    assert (golay.nearby_codewords(y) == golay.nearby_codewords(x)[:, :1]).any(axis=1).all()


def test_all_pairs_within_three_bits_are_found(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b for b in base}
    for b in base:
        for distance in (1, 2, 3, 3, 3, 4):
            flipped = b
            for bit in rng.sample(range(64), distance):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_links_grow_with_a_group_and_not_with_its_square(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(2)]
    prints = {c ^ (1 << a) ^ (1 << b) for c in centres for a in range(20) for b in range(20)} | {rng.getrandbits(64) for _ in range(50)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    assert simhash.links_of_two_bits(table).count() <= 64 * len(signed)
    for distance in range(4):
        got = {}
        for r in simhash.linked_groups(table, distance).collect():
            got.setdefault(r.label, set()).add(r.print)
        ids = list(enumerate(p & ((1 << 64) - 1) for p in signed))
        want = {}
        for i, first in smallest_reachable(ids, distance).items():
            want.setdefault(first, set()).add(signed[i])
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += [t + " extra" for t in texts[:30]] + [t.upper() for t in texts[:10]] + ["two words", "", None, "one"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = {r.doc_id: (int(r.f, 16), r.component_id) for r in got.withColumn("f", simhash.fingerprint_hex(F.col("fingerprint"))).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    want = smallest_reachable(prints)
    assert got == {i: (p, want[i]) for i, p in prints}


def test_near_groups_are_found_without_broadcasts(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", noted)
    monkeypatch.setattr(graph, "stored", noted)
    docs = spark.createDataFrame([(i, f"text number {i // 2}") for i in range(40)], "doc_id long, text string")
    plans.append(simhash.near_duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_near_groups_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def expected_owners(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text).encode(), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def test_exact_owners_match_brute_force(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("aAb") for _ in range(rng.randint(0, 5)))) for i in range(500)] + [(900, "É"), (901, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for trie_bytes in (1, 50, 1 << 20):
        got = sorted(map(tuple, exact_dedup.exact_duplicates(docs, trie_bytes).collect()), key=repr)
        assert got == expected_owners(rows)
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, exact_dedup.exact_duplicates(odd_docs).collect()), key=repr) == expected_owners(odd)


def test_exact_duplicates_of_nothing(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_trie_gives_back_what_was_added():
    rng = random.Random(2)
    trie, want = exact_dedup.RadixTrie(), {}
    for i in range(2000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12)))
        want.setdefault(text, []).append(i)
        trie.add(text, i, i)
    part = dict(trie.take(trie.largest()))
    got = part | dict(trie.take())
    assert got == {t: [ids[0], ids[-1], len(ids)] for t, ids in want.items()} and 0 < len(part) < len(got) and trie.held == 0


def test_trie_of_short_texts_counts_its_nodes():
    trie = exact_dedup.RadixTrie()
    tracemalloc.start()
    for i in range(20_000):
        trie.add(hashlib.md5(str(i).encode()).digest()[:12], i, i)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used / 2 < trie.held < used * 2
