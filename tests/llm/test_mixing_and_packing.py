"""Mixture quotas and packed sequences, checked for what they promise."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import mixing, packing
from postpulse.sources.store import BATCH_ROWS, stored


def words(text):
    return len((text or "").encode().split())


def test_targets_share_by_weight_and_stop_at_the_cap():
    targets = mixing.source_targets([100, 100, 400, 0], [5, 2, 1, 5], 900)
    assert targets == [200, 200, 500, 0] and mixing.source_targets([], [], 0) == []


def test_shard_quotas_part_all_blocks():
    blocks, shards = [17, 0, 5, 40], 7
    seen = defaultdict(list)
    for shard in range(shards):
        for source, (first, n) in enumerate(mixing.shard_quotas(shard, shards, blocks, seed=3)):
            seen[source] += range(first, first + n)
    assert [sorted(seen[s]) for s in range(4)] == [list(range(n)) for n in blocks]


@pytest.fixture(scope="module")
def sourced(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 37)), "cabé"[i % 4] if i % 9 else None) for i in range(800)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_sources_meet_their_targets_to_the_word(sourced):
    plan = mixing.mixture_plan(sourced, block_words=500, shard_words=3000)
    rows = plan.withColumn("source", F.lit(0)).collect()
    texts = {r.doc_id: r for r in sourced.collect()}
    assert len(rows) == 800
    taken, target = defaultdict(int), {}
    for r in rows:
        source = texts[r.doc_id].source
        assert r.size == words(texts[r.doc_id].text)
        own = sum(p.words for p in r.placements)
        assert own <= 2 * r.size
        taken[source] += own
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert len({p.shard for r in rows for p in r.placements}) > 3
    again = mixing.mixture_plan(sourced.repartition(7), block_words=500, shard_words=3000).collect()
    assert {(r.doc_id, tuple(r.placements)) for r in rows} == {(r.doc_id, tuple(r.placements)) for r in again}


def test_mixed_documents_stay_whole(sourced):
    mixed = mixing.mix_documents(sourced.withColumn("shard", F.lit(1)), block_words=500, shard_words=3000)
    assert mixed.columns == [*sourced.columns, "shard"]
    texts = {r.doc_id: r for r in sourced.collect()}
    taken = defaultdict(int)
    for r in mixed.collect():
        assert (r.text, r.source) == (texts[r.doc_id].text, texts[r.doc_id].source)
        taken[r.source] += words(r.text)
    plan = mixing.mixture_plan(sourced, block_words=500, shard_words=3000).collect()
    # At most half of the document at a source's last boundary is missing or too much.
    assert all(abs(taken[texts[r.doc_id].source] - r.target) <= 19 for r in plan)


def test_document_longer_than_its_share_is_not_cut(spark):
    docs = spark.createDataFrame([(1, "word " * 1000, "a"), (2, "word " * 4000, "b")], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs, weights=(5, 2), total_share=0.3)
    assert {words(r.text) for r in mixed.collect()} <= {1000, 4000}


def test_mixing_odd_rows(odd_docs, no_docs):
    assert mixing.mixture_plan(odd_docs).count() == odd_docs.count()
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mixture_plan(no_docs).count() == 0 and mixing.mix_documents(no_docs).count() == 0


def assert_packed(pieces, docs, tokenizer, length=2048):
    """Every id lies in one piece, sequences have no gaps, and only powers of two are short."""
    encode = Tokenizer.from_str(tokenizer)
    wanted = sorted((r.doc_id is None, r.doc_id or 0, [*encode.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs)
    sequences, own = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        own[p.doc_id].append((p.start, p.doc_tokens, ids.tolist()))
    for spans in sequences.values():
        end = 0
        for offset, n in sorted(spans):
            assert offset == end
            end += n
        assert end == length or (end < length and end & (end - 1) == 0)
    counted = defaultdict(int)
    for missing, doc_id, ids in wanted:
        counted[None if missing else doc_id] += len(ids)
        if sum(1 for w in wanted if w[:2] == (missing, doc_id)) == 1:
            joined = [i for _, _, part in sorted(own[None if missing else doc_id]) for i in part]
            assert joined == ids
    assert {k: sum(len(x[2]) for x in v) for k, v in own.items()} == counted


def test_packing_round_trip(odd_docs, no_docs, tokenizer):
    assert_packed(packing.pack_documents(odd_docs, tokenizer).collect(), odd_docs.collect(), tokenizer)
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_documents_are_tokenized_in_small_batches(spark, tokenizer, monkeypatch):
    seen = []

    def noted(df, name, batch_rows=None):
        sizes = df.select("doc_id").mapInArrow(lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches), "n long")
        seen.extend(r.n for r in stored(sizes, name, batch_rows).collect())
        return stored(df, name, batch_rows)

    before = spark.conf.get(BATCH_ROWS)
    monkeypatch.setattr(packing, "stored", noted)
    docs = spark.range(3000).coalesce(1).selectExpr("id as doc_id", "'some text' as text", "'a' as source")
    assert packing.pack_documents(docs, tokenizer).agg(F.countDistinct("doc_id")).first()[0] == 3000
    assert sum(seen) == 3000 and max(seen) <= packing.INPUT_ROWS and spark.conf.get(BATCH_ROWS) == before


def test_sequences_hold_the_sources_in_proportion(spark, tokenizer):
    rows = [(i, "word " * (50 + i % 400), "big" if i % 3 else f"s{i % 5}") for i in range(600)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer).collect()
    total, by_source = sum(p.length for p in pieces), defaultdict(int)
    for p in pieces:
        by_source[p.source] += p.length
    last = max(p.sequence_id for p in pieces if p.length) // 2
    for source, n in by_source.items():
        early = sum(p.length for p in pieces if p.source == source and p.sequence_id < last)
        assert abs(early - last * 2048 * n / total) < 4 * packing.TURN_TOKENS


def test_encoder_agrees_with_the_tokenizer_library(tokenizer):
    encode, exact = packing.encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in ["", "It's  two\n\n spaces \t", " <|endoftext|> x", "é \x85 ３４", "don't 'S", "日本語 text", "\U0001f600‍"]:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids
