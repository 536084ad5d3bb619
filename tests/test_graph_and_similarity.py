"""Iterative graph jobs and near-duplicate search against plain Python."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.operators import graph, hashtags
from postpulse.plans import jobs


def test_pagerank_matches_power_iteration(spark):
    edges = graph.retweet_edges(jobs._clean(spark, sf_dir("sf0.01"))).filter(F.col("src") != F.col("dst"))
    got = {r.screen_name: r.rank for r in graph.pagerank(edges).collect()}
    e = [tuple(r) for r in edges.collect()]
    nodes = sorted({s for s, _, _ in e} | {d for _, d, _ in e})
    ix = {n: i for i, n in enumerate(nodes)}
    out = {}
    for s, _, n in e:
        out[s] = out.get(s, 0) + n
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, n in e:
        m[ix[d], ix[s]] += n / out[s]
    dangling = np.array([n not in out for n in nodes])
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        x = 0.15 / len(nodes) + 0.85 * (m @ x + x[dangling].sum() / len(nodes))
    assert got.keys() == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for name, want in zip(nodes, x):
        assert got[name] == pytest.approx(want, rel=1e-4)


def _union_find_min(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    clean = jobs._clean(spark, sf_dir("sf0.01"))
    got = {r.screen_name: r.component for r in graph.author_components(clean).collect()}
    edges = [tuple(r) for r in graph.interaction_edges(clean).collect()]
    assert got == _union_find_min(edges)


def test_components_on_a_long_chain(spark):
    names = [f"n{i:03d}" for i in range(60)]
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 60


def test_cooccurrence_counts_each_pair_once_per_row(spark):
    rows = [(["x", "y", "x", None, "z"],), (["y", "x"],), (["Y", "y"],), (None,), ([],)]
    clean = spark.createDataFrame(rows, "tags array<string>").select(
        F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"))
    got = sorted(tuple(r) for r in hashtags.cooccurrence(clean).collect())
    assert got == [("Y", "y", 1), ("x", "y", 2), ("x", "z", 1), ("y", "z", 1)]


def test_topic_clusters_are_not_glued_by_a_hub_tag(spark):
    # Made-up tag sets: two topics, plus a hub tag that appears in every post.
    rows = [["Hub", "Final", "Goal"]] * 6 + [["Hub", "Goal", "Keeper"]] * 5 + \
           [["Hub", "Vote", "Poll"]] * 6 + [["Hub", "Poll", "Ballot"]] * 5 + [["Lonely"]]
    clean = spark.createDataFrame([(r,) for r in rows], "tags array<string>").select(
        F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"))
    got = {r.ht: r.topic for r in hashtags.topic_clusters(clean, min_lift=1.5).collect()}
    assert got["Final"] == got["Goal"] == got["Keeper"]
    assert got["Vote"] == got["Poll"] == got["Ballot"]
    assert got["Goal"] != got["Poll"]
    assert got["Lonely"] == "Lonely"


def test_rare_tags_do_not_push_out_a_frequent_tags_partners(spark):
    # Made-up tag sets: Cup and Final often meet; rarer tags meet only Cup, or only Final, and so have the higher lift.
    rows = [["Cup", "Final"]] * 40 + [["Cup", f"c{i}"] for i in range(5)] * 6 + [["Final", f"f{i}"] for i in range(5)] * 6
    rows += [[f"Other{i % 20}"] for i in range(400)] + [["Other1", "Other2"]]
    clean = spark.createDataFrame([(r,) for r in rows], "tags array<string>").select(
        F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"))
    got = {r.ht: r.topic for r in hashtags.topic_clusters(clean).collect()}
    assert {got[t] for t in ["Cup", "Final", *(f"{k}{i}" for k in "cf" for i in range(5))]} == {"Cup"}
    assert got["Other1"] != got["Other2"]
