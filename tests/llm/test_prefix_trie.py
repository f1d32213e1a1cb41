"""The prefix trie against a plain version, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from farpoint.llm import prefix_trie, skew

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>, name string"


def expected(talks):
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in talks:
        path = [((t or ("", ""))[0] or "", (t or ("", ""))[1] or "") for t in turns or []]
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(key)
            if d:
                children[tuple(path[: d - 1])].add(tuple(path[:d]))
    first = {p: min((k for k in ks if k is not None), default=None) for p, ks in members.items()}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].encode().split()) if p else 0
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = own + sum(saved[c] for c in children[p])
    return sorted((first[p] or -1, len(p), first[p[:-1]] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p]) for p in members)


def found(spark, talks):
    trie = prefix_trie.build_trie(spark.createDataFrame([(k, t, "x") for k, t in talks], TURNS).repartition(3))
    rows = trie.nodes.collect()
    assert trie.ends.count() == len(talks)
    assert {r.name for r in trie.ends.select("name").distinct().collect()} <= {r.name for r in rows}
    return sorted((r.first or -1, r.depth, r.parent_first, r.n_members, r.n_children, r.n_leaves, r.saved_words) for r in rows)


@pytest.mark.parametrize("longest", [1, 2, 3, 8, 13])
def test_nodes_equal_the_definition(spark, longest):
    rng = random.Random(longest)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "b b", "c c c"]))
    talks = [(i, [turn() for _ in range(rng.randint(0, longest))]) for i in range(150)]
    talks += [(1000 + i, talks[5][1] + [("user", "more words here")]) for i in range(60)]
    assert found(spark, talks) == expected(talks)


def test_odd_conversations(spark):
    long = [("user", f"turn {i}") for i in range(300)]
    talks = [(4, None), (5, []), (6, [(None, None)]), (7, [("", "")]), (8, [None, ("a", "b")]), (9, long), (9, long[:200]), (None, [("x", "y")]), (3, [("ab", "c")]), (2, [("a", "bc")]), (1, [("a", "w " * 50_000)])]
    assert found(spark, talks) == expected(talks)
    assert found(spark, [(4, None), (5, [])]) == [(4, 0, None, 2, 0, 1, 0)]
    assert found(spark, []) == []


def test_hot_keys_are_looked_up_without_meeting(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else f"k{i}") for i in range(3000)], "id int, k string")
    table = rows.filter("k is not null").groupBy("k").count().selectExpr("k", "count as n", "upper(k) as v")
    got = skew.look_up(rows, table, "k", "n", rows.id)
    assert got.count() == 3000 and got.filter("not (v <=> upper(k))").count() == 0
