"""Keyed stores, sessions and global positions against plain Python."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from postpulse.operators import dedupe, timeseries
from postpulse.operators.ordering import with_positions
from postpulse.plans import jobs
from postpulse.sources import tables
from postpulse.sources.store import PublishedTable
from compare import spark_rows
from conftest import sf_dir


def test_post_store_batches_equal_one_merge_and_reapply_is_noop(spark, scratch_dir):
    lines = tables.read_post_lines(spark, sf_dir("sf0.01"))
    rows = jobs.post_store_rows(lines).cache()
    files = [r.file_name for r in lines.select("file_name", "landed_at").distinct().orderBy("landed_at", "file_name").collect()]
    order = jobs.POST_STORE_ORDER
    all_at_once = dedupe.KeyedStore(spark, os.path.join(scratch_dir, "a"), "id", order).merge(rows)
    stepwise = dedupe.KeyedStore(spark, os.path.join(scratch_dir, "b"), "id", order)
    # Apply the files in reverse, one at a time: order of arrival must not matter.
    for name in reversed(files[:40]):
        stepwise.merge(rows.filter(F.col("file_name") == name))
    stepwise.merge(rows.filter(~F.col("file_name").isin(files[:40])))
    before = stepwise.current()
    again = stepwise.merge(rows.filter(F.col("file_name") == files[3]))
    key = sorted
    assert key(map(tuple, before.collect())) == key(map(tuple, all_at_once.collect()))
    assert key(map(tuple, again.collect())) == key(map(tuple, all_at_once.collect()))


def _brute_sessions(events, gap):
    out = []
    by_author = {}
    for author, ts in events:
        by_author.setdefault(author, []).append(ts)
    for author, times in by_author.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= gap:
                out.append((author, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((author, start, prev + gap, n))
    return sorted(out)


def test_sessions_across_chunk_boundaries(spark):
    rng = random.Random(7)
    base = datetime.datetime(2026, 6, 11, 23, 0, 0)
    events = []
    for author in ["hot", "a", "b"]:
        t = base
        for _ in range(400 if author == "hot" else 30):
            t += datetime.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 59, 61, 90]))
            events.append((author, t))
    events.append(("hot", events[5][1]))
    df = spark.createDataFrame(events, "screen_name string, ts timestamp")
    want = _brute_sessions(events, datetime.timedelta(minutes=30))
    for chunk in (5, 60, 1440):
        got = sorted(tuple(r) for r in timeseries.sessions(df, gap_minutes=30, chunk_minutes=chunk).collect())
        assert got == want


def test_positions_are_dense_and_follow_the_order(spark):
    data = [(f"u{i:04d}", float(random.Random(i).randint(-5, 5))) for i in range(2000)]
    df = spark.createDataFrame(data, "screen_name string, rating double").repartition(7)
    order = [F.col("rating").desc_nulls_last(), F.col("screen_name").asc_nulls_last()]
    got = [(r.position, r.screen_name) for r in with_positions(df, order).orderBy("position").collect()]
    want = sorted(data, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, name) for i, (name, _) in enumerate(want)]


def test_batch_updates_replay_and_latest_value(spark, scratch_dir):
    store = dedupe.BatchUpdates(spark, os.path.join(scratch_dir, "updates"), ["w", "k"])
    assert store.current() is None
    schema = "w int, k string, n bigint"
    store.write(spark.createDataFrame([(1, "a", 2), (1, "b", 1)], schema), 0)
    store.write(spark.createDataFrame([(1, "a", 5)], schema), 1)
    # A retried micro-batch writes the same rows again under the same id.
    store.write(spark.createDataFrame([(1, "a", 5)], schema), 1)
    store.write(spark.createDataFrame([(2, "a", 1), (1, "b", 3)], schema), 2)
    got = sorted(tuple(r) for r in store.current().select("w", "k", "n").collect())
    assert got == [(1, "a", 5), (1, "b", 3), (2, "a", 1)]


def test_profile_store_same_for_any_batches(spark, scratch_dir):
    rows = jobs.profile_rows(tables.read_posts(spark, sf_dir("odd"))).cache()
    whole = dedupe.KeyedStore(spark, os.path.join(scratch_dir, "whole"), "screen_name", jobs.PROFILE_ORDER).merge(rows)
    parts = dedupe.KeyedStore(spark, os.path.join(scratch_dir, "parts"), "screen_name", jobs.PROFILE_ORDER)
    # Newest ids first, in three uneven batches.
    for lo, hi in [(2, 3), (0, 1), (1, 2)]:
        parts.merge(rows.filter((F.pmod("last_post_id", F.lit(3)) >= lo) & (F.pmod("last_post_id", F.lit(3)) < hi)))
    key = ["screen_name", "last_post_id", "statuses_count", "followers_count"]
    assert sorted(map(tuple, parts.current().select(*key).collect()), key=repr) == \
        sorted(map(tuple, whole.select(*key).collect()), key=repr)


def test_keyed_store_rewrites_only_touched_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    store = dedupe.KeyedStore(spark, path, "k", ["seq"], partition_of=F.pmod(F.col("k"), F.lit(3)))
    schema = "k bigint, seq bigint, v string"
    store.merge(spark.createDataFrame([(k, 1, f"a{k}") for k in range(9)], schema))
    store.merge(spark.createDataFrame([(3, 2, "b3"), (6, 0, "old")], schema))
    # The second version holds only partition 0 (keys 0, 3, 6).
    assert sorted(n for n in os.listdir(os.path.join(path, "v00000002")) if not n.startswith(".")) == ["_SUCCESS", "_part=0"]
    got = {r.k: r.v for r in store.current().collect()}
    assert got == {0: "a0", 1: "a1", 2: "a2", 3: "b3", 4: "a4", 5: "a5", 6: "a6", 7: "a7", 8: "a8"}


def test_merged_updates_stay_few_and_right(spark, scratch_dir):
    path = os.path.join(scratch_dir, "updates")
    store, want = dedupe.BatchUpdates(spark, path, "k", fanout=3), {}
    rng = random.Random(5)
    for batch in range(31):
        if batch == 17:
            # A new process goes on, and replays the last batch.
            store = dedupe.BatchUpdates(spark, path, "k", fanout=3)
            store.write(rows, batch - 1)
        changed = {rng.randint(0, 40): batch for _ in range(3)}
        rows = spark.createDataFrame(list(changed.items()), "k int, n int").coalesce(1)
        store.write(rows, batch)
        want |= changed
        if batch % 10 == 8:
            assert dict(map(tuple, store.current().select("k", "n").collect())) == want
    levels = [name for name in os.listdir(path) if name.startswith("level=")]
    assert len(levels) == 4
    # Up to two stretches a level, besides what the first process left behind.
    assert sum(len([n for n in os.listdir(os.path.join(path, level)) if n.startswith("batch=")]) for level in levels) <= 4 * 6 + 6


def test_readers_keep_their_build(spark, scratch_dir):
    table = PublishedTable(spark, os.path.join(scratch_dir, "table"))
    assert table.current() is None and table.superseded() == []
    first = table.publish(spark.range(3))
    second = table.publish(spark.range(5))
    assert (first.count(), second.count(), table.current().count(), len(table.superseded())) == (3, 5, 5, 1)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        table.publish(broken)
    assert table.current().count() == 5


@pytest.mark.parametrize("job", [jobs.clean_posts_build, jobs.token_table_build, jobs.malformed_line_quarantine, jobs.lexicon_load])
def test_a_rebuild_leaves_earlier_results_readable(spark, job):
    first = job(spark, sf_dir("sf0.001"))
    again = job(spark, sf_dir("odd"))
    last = job(spark, sf_dir("sf0.001"))
    assert spark_rows(first) == spark_rows(last) and again.count() > 0
    if job is jobs.lexicon_load:
        assert spark.table(f"{spark.catalog.currentDatabase()}.dictionary").count() == last.count()
