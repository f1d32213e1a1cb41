"""Operators that relate rows to each other, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm import components, mixing, preferences, simhash, url_filter

TURNS = "array<struct<role:string,text:string>>"


def test_links_connect_exactly_what_is_within_three_bits(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(2**63), 2**63, 300)
    flips = np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 64, (4, 300)), axis=0)
    ball = seeds[0] ^ (np.int64(1) << np.arange(40)) ^ (np.int64(1) << rng.integers(0, 64, 40))  # a dense group
    prints = np.unique(np.concatenate([seeds, seeds ^ flips, ball, [0, -1]]))
    group = prints.copy()
    close = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 3
    for _ in prints:
        group = np.where(close, group[None, :], 2**63 - 1).min(axis=1)
    links = simhash.links(spark.createDataFrame([(int(p),) for p in prints], "fp bigint"))
    found = {r.node: r.component for r in components.components(links).collect()}
    assert {int(p): found.get(int(p), int(p)) for p in prints} == dict(zip(prints.tolist(), group.tolist()))


def test_large_anchor_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] | 1 << bit)
    near = {c ^ (1 << b) for c in chain[:8] for b in range(40)} | set(chain)
    links = simhash.links(spark.createDataFrame([(c,) for c in near], "fp bigint"))
    assert {r.component for r in components.components(links).collect()} == {0}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text), (1, text + " more"), (7, None), (8, ""), (9, "quite another text here"), (None, text), (3, text), (None, "alone")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id bigint, text string, component string")
    got = defaultdict(set)
    for r in simhash.near_duplicates(docs).collect():
        got[r.doc_id].add(r.component)
    assert got == {3: {1}, 1: {1}, 7: {7}, 8: {7}, 9: {9}, None: {1, None}}
    kept = simhash.one_of_each(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 7, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def water_fill(children, budget):
    """Reference: raise every open child in proportion to its weight until it is full."""
    got = dict.fromkeys(children, 0.0)
    while budget > 1e-9 and (left := {k: w for k, (c, w) in children.items() if w and c - got[k] > 1e-9}):
        step = min(budget / sum(left.values()), min((children[k][0] - got[k]) / w for k, w in left.items()))
        for k, w in left.items():
            got[k] += step * w
        budget -= step * sum(left.values())
    return got


def test_shares_move_to_siblings_first(spark):
    children = {"a": (10.0, 1.0), "b": (100.0, 2.0), "c": (1000.0, 1.0), "d": (5.0, 5.0), "e": (50.0, 0.0)}
    for budget in (4.0, 90.0, 400.0, 5000.0):
        rows = [(k, c, w, budget) for k, (c, w) in children.items()]
        groups = spark.createDataFrame(rows, "_level_x string, capacity double, weight double, budget double")
        got = {r._level_x: r.budget for r in mixing.share_out(groups, [F.lit(0)]).collect()}
        assert {k: got.get(k, 0.0) for k in children} == pytest.approx(water_fill(children, budget))


def test_mixture_meets_its_budget_without_breaking_epochs(spark):
    rows = [(i, ["web", "books", None][i % 3], f"s{i % 7}" if i % 5 else "hot", 1 + i % 9) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, domain string, source string, epoch bigint")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    total = sum(r[3] for r in rows)
    plan = mixing.plan_mixture(docs, levels, {"web": 3}, 1.2, max_epochs=3, tokens=F.col("epoch"))
    times, tokens = defaultdict(int), defaultdict(int)
    for r in plan.select(docs).collect():
        times[r.doc_id] += 1
        tokens[rows[r.doc_id][1]] += rows[r.doc_id][3]
    assert max(times.values()) <= 3
    assert sum(tokens.values()) == pytest.approx(1.2 * total, rel=0.02)
    assert tokens["web"] == pytest.approx(3 * tokens["books"], rel=0.02)
    by_leaf = defaultdict(set)
    for key, domain, source, _ in rows:
        by_leaf[domain, source].add(times[key])
    assert all(max(seen) - min(seen) <= 1 for seen in by_leaf.values())
    assert mixing.plan_mixture(docs.limit(0), levels, {}, 1, tokens=F.col("epoch")).select(docs).count() == 0


def test_empty_texts_are_not_repeated_beyond_the_passes_of_their_group(spark):
    docs = spark.createDataFrame([(i, "a", i % 3 // 2) for i in range(600)], "doc_id bigint, source string, size int")
    plan = mixing.plan_mixture(docs, {"source": F.col("source")}, {}, 1, tokens=F.col("size"))
    assert sorted(r.doc_id for r in plan.select(docs).collect()) == list(range(600))


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    hi, a, b = ("user", "hi"), ("assistant", "a"), ("assistant", "b")
    pairs = [(1, [hi, a], [hi, b, hi]), (2, [], None), (3, [hi], [hi]), (4, [("user", None)], [("user", None), (None, "z")]), (5, [a], [b])]
    docs = spark.createDataFrame([(*p, "old") for p in pairs], f"id int, chosen {TURNS}, rejected {TURNS}, prompt string")
    for r in preferences.format_preferences(docs).collect():
        _, chosen, rejected = next(p for p in pairs if p[0] == r.id)
        shared = 0
        while shared < min(len(chosen), len(rejected or [])) and chosen[shared] == rejected[shared]:
            shared += 1
        render = lambda turns: "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns)
        assert r.prompt == render(chosen[:shared])
        for turns, segments in ((chosen, r.chosen), (rejected or [], r.rejected)):
            assert "".join(s.text for s in segments) == render(turns[shared:])
            assert [s.text for s in segments if s.learn] == [f"{t}<|im_end|>\n" for role, t in turns[shared:] if role == "assistant"]


def test_conversations_are_ordered_and_repeated_rows_count_once(spark):
    # Made-up chat turns.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, None, None, None)]
    talks = preferences.conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in talks.collect()} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_url_lists_match_every_spelling_and_nothing_else(spark):
    pages = [(f"https://www.h{i}.org/p/{i}?ref=x", "old") for i in range(3000)] + [(None, "old"), ("", "old"), ("no scheme", "old")]
    listed = [(f"http://H{i}.org/p/{i}/#top",) for i in range(0, 3000, 7)] + [(None,), ("http://h0.org/p/0",)]
    found = url_filter.listed_pages(spark.createDataFrame(pages, "url string, listed string"), spark.createDataFrame(listed, "url string"))
    got = {r.url: r.listed for r in found.collect()}
    assert len(got) == len(pages) == found.count()
    assert {u for u, on in got.items() if on} == {f"https://www.h{i}.org/p/{i}?ref=x" for i in range(0, 3000, 7)}


def test_longest_url_rule_decides(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    cases = {
        "http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de#/en/": ("example.net", "/de", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "x.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    judged = url_filter.judge_urls(pages, pages.limit(0), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == cases


def test_a_busy_anchor_is_shared_by_many_tasks(spark):
    """20,000 different fingerprints around one anchor: values that agree in 31 bits, one home for all."""
    prints = spark.range(20_000).select((F.col("id") * 4_294_967_296 * 7).alias("fp"))
    found = simhash.links(prints)
    groups = {r.node: r.component for r in components.components(found).collect()}
    rng = np.random.default_rng(1)
    values = np.arange(20_000, dtype=np.int64) * 4_294_967_296 * 7
    for value in rng.choice(values, 50):
        close = values[np.bitwise_count((values ^ value).view(np.uint64)) <= 3]
        assert len({groups.get(int(v), int(v)) for v in close}) == 1


def test_no_table_of_fingerprints_is_broadcast(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some text"), F.col("id") % 40).alias("text"))
    for found in (simhash.near_duplicates(docs), simhash.links(spark.range(60), "id"), simhash.one_of_each(docs)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
