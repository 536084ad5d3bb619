"""Stages of the corpus pipeline on odd and empty tables."""

import corpus_pipeline
from conftest import sf_dir
from postpulse.llm import simhash


def _lowered(rows):
    return {(r.text or "").encode("utf-8").lower() for r in rows}


def test_exact_stage_keeps_every_text_once(spark, odd_docs):
    kept = corpus_pipeline.drop_exact_copies(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert _lowered(rows) == _lowered(odd_docs.collect())
    named = [(r.text or "").encode("utf-8").lower() for r in rows if r.doc_id is not None]
    assert len(named) == len(set(named))


def test_near_stage_keeps_one_of_each_group(spark, odd_docs):
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    groups = simhash.near_duplicate_groups(docs).collect()
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})
    # With ids used twice, every group still has a row.
    left = simhash.near_duplicate_groups(corpus_pipeline.drop_near_copies(spark, odd_docs, "")).collect()
    assert {r.fingerprint for r in left} >= {r.fingerprint for r in groups if r.doc_id == r.component_id}


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, no_docs):
    tables_dir = sf_dir("sf0.001")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables_dir)
            rows = out.count()
            assert rows == 0 if docs is no_docs else rows > 0, name
            if stage is not corpus_pipeline.pack_sequences:
                assert out.columns == docs.columns, name


def test_whole_pipeline(spark):
    packed = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    fill = packed.groupBy("sequence_id").sum("length").collect()
    assert fill and max(r[1] for r in fill) <= 2048
