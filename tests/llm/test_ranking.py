"""Ranked search against a plain version, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from farpoint.llm import ranking


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, queries, top):
    found = {}
    bags = [(k, Counter(terms(t))) for k, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    for q, text in queries:
        scored = []
        for key, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(1, total)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1)))
                score += weight * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0 and key is not None:
                scored.append((-score, key))
        found[q] = [(i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:top])]
    return found


def ranked(spark, docs, queries, top=10):
    found = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), spark.createDataFrame(queries, "item_id int, text string"), top=top
    )
    got = {q: [] for q, _ in queries}
    for r in sorted(found.collect(), key=lambda r: (r.item_id, r["rank"])):
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    return got


def test_ranks_equal_the_definition(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "x1"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "... !"), (303, "W1 w1-W2_w3"), (None, "w1 w2"), (304, docs[0][1]), (305, docs[0][1]), (306, "w5 " * 60_000), (7, "w9 again")]
    queries = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(90, None), (91, "unknown words"), (92, "w1 w1 W1"), (93, docs[0][1])]
    assert ranked(spark, docs, queries) == expected(docs, queries, 10)
    assert ranked(spark, docs, queries, top=400) == expected(docs, queries, 400)


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_PER_PASS", 2)
    docs, queries = [(1, "a b c"), (2, "b c d"), (3, "e")], [(i, t) for i, t in enumerate(["a b", "c d", "e", "b"])]
    assert ranked(spark, docs, queries) == expected(docs, queries, 10)


def test_empty_tables_give_no_ranks(spark):
    docs, queries = (spark.createDataFrame([(1, "a b")], f"{k} bigint, text string") for k in ("doc_id", "item_id"))
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0
    assert ranking.rank_documents(docs.limit(0), queries).count() == 0


def test_shared_parts_sum_up_to_the_queries():
    rng = random.Random(2)
    queries = [[rng.randrange(12) for _ in range(rng.randint(0, 15))] for _ in range(40)]
    parts = ranking.mine_shared_parts(np.arange(12), queries)
    assert parts.pairs

    def spelled(symbol):
        return [symbol] if symbol < 12 else [t for s in parts.pairs[symbol - 12] for t in spelled(s)]

    for query, symbols in zip(queries, parts.queries):
        assert sorted(query) == sorted(t for s in symbols for t in spelled(s))
    left = Counter(frozenset(p) for q in parts.queries for p in {(a, b) for a in q for b in q if a < b})
    assert max(left.values(), default=1) == 1
