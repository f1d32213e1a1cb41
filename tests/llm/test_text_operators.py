"""Operators on single texts against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farpoint.llm import bpe, fingerprints, language, licences, quality_model, quality_rules, simhash

# Made-up texts: null, empty, blank, repeated, very long, other scripts, contractions, a special token.
ODD_TEXTS = [
    None, "", "  \t\n", "one", "a b c d e f", "a b c d e f", "x a b c d e f", " A\tb C d\ne f\r\n\n", "don't 'tis ''s we'll\n\n's",
    "é è 日本語 😀😀 ½", "a\na\n\na\r\na", "w " * 70_000, "***\n***\n| a | b |", "end<|endoftext|>of text", "<|endoftext|>", "'d've'll  a' s",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_sketches_of_everything_equal_exact_containment(odd):
    rows = odd.select("doc_id", fingerprints.sketch(F.col("text"), fraction=1.0).alias("s"))
    got = {r.doc_id: set(r.s) for r in rows.collect()}
    exact = {}
    for i, text in enumerate(ODD_TEXTS):
        w = words(text)
        exact[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    for i in exact:
        assert len(got[i]) == len(exact[i])
        for j in exact:
            assert len(got[i] & got[j]) == len(exact[i] & exact[j])


def test_sketch_estimates_containment_and_merges(spark):
    left, right = (" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 4000), (3000, 40_000)))
    both = spark.createDataFrame([(left, right)], "a string, b string").select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "ab"])
    part, merged = both.select(fingerprints.containment(F.col("a"), F.col("b")), fingerprints.merged(F.col("a"), F.col("b"))).first()
    assert abs(part - 0.25) < 0.06
    assert abs(len(merged) - 10_000) < 600
    empty = both.select(fingerprints.likeness(F.array().cast("array<bigint>"), F.col("a"))).first()[0]
    assert empty == 0


def test_short_passages_are_found_in_longer_texts(spark):
    # Passages of five shingles: about a quarter of them have no hash below the limit.
    words = [f"w{i}" for i in range(900)]
    rows = [(" ".join(words[i : i + 9]), " ".join(words)) for i in range(0, 890, 9)] + [("", "w1")]
    texts = spark.createDataFrame(rows, "a string, b string")
    both = texts.select("a", "b", *[fingerprints.sketch(F.col(c)).alias(f"{c}_sketch") for c in "ab"])
    found = both.select(
        fingerprints.text_likeness(*map(F.col, ("a_sketch", "b_sketch", "a", "b"))).alias("alike"),
        (fingerprints.merged(F.col("a_sketch"), F.col("b_sketch")) == F.col("b_sketch")).alias("same"),
    ).collect()
    assert all(r.alike == 1 and r.same for r in found[:-1])
    assert found[-1].alike == 0


def test_simhash_fingerprints_equal_the_definition(odd):
    def expected(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64(" ".join(w[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(w) - 2))] if w else []
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return value - (1 << 64) if value >> 63 else value

    got = {r.doc_id: r.fp for r in odd.select("doc_id", simhash.fingerprint(F.col("text")).alias("fp")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD_TEXTS)}


def test_quality_measures_equal_plain_counts(odd):
    def expected(text):
        w, seen, repeated_lines = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {i + s for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for s in range(3)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(again)

    got = {r.doc_id: tuple(r.m)[:5] for r in odd.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD_TEXTS)}


def test_binomial_test_is_exact():
    # With no rejection among n texts, (1 - limit) ** n is the chance at a true rate of limit.
    assert quality_rules.surely_below(0, 299, 0.01, 0.05)
    assert not quality_rules.surely_below(0, 298, 0.01, 0.05)
    assert not quality_rules.surely_below(0, 0, 0.01, 0.05)
    assert not quality_rules.surely_below(5, 300, 0.01, 0.05)


def test_rules_reject_bad_texts_only_where_evidence_suffices(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = " ".join(f"word{i}***" for i in range(60))
    rows = [(i, "a", good) for i in range(6000)] + [(i, "a", bad) for i in range(6000, 6500)]
    rows += [(7000, "b", bad), (7001, None, good), (7002, "a", None), (7003, "a", "too short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(i, int(i < 6000)) for i in range(6500)] + [(1, 1), (2, 0), (9, None)], "doc_id bigint, quality int")
    judged = {r.doc_id: r for r in quality_rules.fit(docs, labels).judge(docs).select("doc_id", "kept", "base_failed").collect()}
    assert all(judged[i].kept for i in range(6000)) and not any(judged[i].kept for i in range(6000, 6500))
    assert judged[7000].kept and judged[7001].kept
    assert judged[7002].base_failed and judged[7003].base_failed
    assert quality_rules.fit(docs.limit(0), labels).judge(docs.limit(0)).count() == 0


def test_some_hundred_good_texts_suffice_for_cutoffs(spark):
    # Made-up texts; with four languages, 436 good labels prove a rate under 1%.
    good, bad = (" ".join(f"word{i}{end}" for i in range(60)) for end in ("", "***"))
    sizes = {"a": 440, "b": 440, "c": 440, "d": 430, "e": 5}
    rows = [(lang, good) for lang, n in sizes.items() for _ in range(n)] + [(lang, bad) for lang in sizes for _ in range(9)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, lang string, text string")
    labels = docs.select("doc_id", (F.col("text") == good).cast("int").alias("quality"))
    judged = quality_rules.fit(docs, labels).judge(docs)
    kept = {(r.lang, r.text == good): r.n for r in judged.filter("kept").groupBy("lang", "text").agg(F.count("*").alias("n")).collect()}
    assert kept == {**{(lang, True): n for lang, n in sizes.items()}, ("d", False): 9, ("e", False): 9}


def test_a_rule_that_hits_good_texts_leaves_the_others_their_cutoffs():
    # Rows: good texts, good and bad ones with many capitals, bad ones with many symbols.
    never = len(quality_rules.CUTOFFS)
    levels = np.array([[never] * 4, [never, never, never, 2], [12, never, never, never]])
    bad, good, aside = np.array([[0, 80, 50], [6000, 600, 0], [2000, 200, 0]])
    assert quality_rules.pick_cutoffs(levels, bad, good, aside, 0.01, 0.05) == {"symbols": quality_rules.CUTOFFS[12]}
    assert quality_rules.pick_cutoffs(levels, bad, good * 0, aside * 0, 0.01, 0.05) == {}


def test_bpe_equals_the_library_and_returns_the_text(odd, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for table_words in (0, bpe.TABLE_WORDS):
        codec = bpe.fit_codec(odd, path, size=table_words)
        rows = odd.select("text", codec.encode(F.col("text")).alias("ids")).withColumn("back", codec.decode(F.col("ids"))).collect()
        for r in rows:
            assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
            assert r.back == (r.text or "")


def test_languages_of_unseen_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language.train(docs.filter(~held))
    rows = docs.filter(held).select("lang", models.identify(F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.language for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("The",)], "text string").select(models.identify(F.col("text")).alias("f")).collect()
    assert [r.f.language == "und" for r in odd] == [True, True, True, False]
    assert language.train(docs.limit(0)).languages == []


def test_quality_of_unseen_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.train(docs, labels.filter(~held))
    rows = docs.filter(held).join(labels, "doc_id").select("quality", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in rows) >= 0.95 * len(rows)
    empty = quality_model.train(docs.limit(0), labels)
    assert docs.select(empty.score(F.col("text")).alias("s")).distinct().collect()[0].s == 0.5


def test_licences_by_sentence_order(spark):
    # Made-up documents around public licence sentences.
    grant = licences.SENTENCES["mit-grant"]
    condition = licences.SENTENCES["mit-condition"]
    texts = {
        "Prose.\nReleased under the MIT License.\nMore prose": "MIT",
        "we wrote about the MIT License.": None,
        f"# {grant.replace(' software ', ' software\n# ')}:\n#\n# {condition.capitalize()}.\n": "MIT",
        f"{condition}. {grant}.": None,
        "": None,
    }
    docs = spark.createDataFrame([(t, "old") for t in [*texts, None]], "text string, licence string")
    assert {r.text: r.licence for r in licences.scan_licences(docs).collect()} == {**texts, None: None}


# Notices as their licences give them; the names of owners are made up.
NOTICES = {
    ("MIT", "mit-grant mit-condition"): """MIT License

Copyright (c) 2020 Ada Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND""",
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"): """Copyright (c) 2020, Ada Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS""",
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"): """Copyright (c) 2020, Ada Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS""",
    ("ISC", "isc-grant"): """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    ("MPL-2.0", "mpl-form"): """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ("GPL-2.0", "gpl-terms version-2"): """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    ("LGPL-2.1", "lgpl-terms version-2-1"): """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    ("GPL-3.0", "gpl-terms version-3"): """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 3 of the License, or
(at your option) any later version.""",
    ("GPL-3.0", "gpl-free gpl-copy"): """    Copyright (C) 2020  Ada Example

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    ("GPL-3.0", "gpl-free"): """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    ("Apache-2.0", "apache-header apache-use apache-copy"): """Copyright 2020 Ada Example

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS""",
    ("Apache-2.0", "apache-header"): 'Licensed under the Apache License, Version 2.0 (the "License");',
    ("Apache-2.0", "apache-notice"): "Licensed under the Apache License, Version 2.0.",
    ("Apache-2.0", "apache-spdx"): "// SPDX-License-Identifier: Apache-2.0",
    ("GPL-3.0", "gpl3-notice"): "This work is licensed under the GNU General Public License, version 3.",
    ("GPL-3.0", "gpl3-spdx"): "/* SPDX-License-Identifier: GPL-3.0-or-later */",
    ("MIT", "mit-notice"): "Released under the MIT License.",
    ("MIT", "mit-licensed"): "Licensed under the MIT license.",
    ("MIT", "mit-spdx"): "# SPDX-License-Identifier: MIT",
    ("CC-BY-NC-4.0", "cc-by-nc"): "Licensed under CC BY-NC 4.0.",
    ("CC-BY-SA-4.0", "cc-by-sa"): "Licensed under CC BY-SA 4.0.",
    ("CC-BY-4.0", "cc-by"): "Licensed under CC BY 4.0.",
    ("all-rights-reserved", "reserved"): "Copyright 2020 Ada Example. All rights reserved.",
}


def test_every_licence_rule_matches_its_notice_as_written(spark):
    assert set(NOTICES) == {(licence, " ".join(ids)) for licence, ids in licences.RULES}
    forms = {"plain": str, "comment": lambda t: "\n".join(f"# {line}".rstrip() for line in t.split("\n")), "crlf": lambda t: t.replace("\n", "\r\n")}
    rows = [(*rule, form, change(f"{notice}\n\nimport os\n")) for rule, notice in NOTICES.items() for form, change in forms.items()]
    found = licences.scan_licences(spark.createDataFrame(rows, "expected string, ids string, form string, text string")).collect()
    assert [(r.ids, r.form, r.licences, r.licence_sentences) for r in found if r.licences != [r.expected] or " ".join(r.licence_sentences) != r.ids] == []


def test_licences_on_lines_and_across_line_ends_are_both_found(spark):
    # Made-up documents: a heading without a full stop, a wrapped notice, and one with a blank line after each line.
    wrapped = "This work is licensed under the GNU General\nPublic License version 3."
    texts = {
        f"My project\nReleased under the MIT License.\n\n{wrapped}\n": (["GPL-3.0", "MIT"], ["mit-notice", "gpl3-notice"]),
        wrapped.replace("\n", "\n\n"): (["GPL-3.0"], ["gpl3-notice"]),
        "Released under the MIT License.\nReleased under the MIT License.": (["MIT"], ["mit-notice", "mit-notice"]),
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: (r.licences, r.licence_sentences) for r in found} == texts


def test_licences_from_tables_of_the_caller(spark):
    # A made-up licence, and copies of one text beside texts that match nothing.
    sentences = spark.createDataFrame([("share", "Share this freely!"), ("name", "Name its author.")], "sentence_id string, sentence string")
    rules = spark.createDataFrame([(0, "Both", ["share", "name"]), (1, "Share", ["share"]), (2, "None", [])], "priority int, licence string, sentence_ids array<string>")
    long = "Nothing to see. " * 50_000 + "Share this freely. Name its author."
    texts = {"Share this freely. Name its author.": ["Both"], "Name its author. Share this freely.": ["Share"], long: ["Both"], "": [], "Other.": []}
    docs = spark.createDataFrame([(t, "x", "y") for t in [*texts, *texts, None]], "text string, uses string, digest string")
    scan = lambda rows: licences.scan_licences(rows, sentences=sentences, rules=rules, hint=None)
    found = scan(docs).collect()
    assert len(found) == 2 * len(texts) + 1
    assert all((r.licences, r.uses, r.digest) == (texts.get(r.text, []), "x", "y") for r in found)
    assert scan(docs.limit(0)).count() == 0
    apart = "\n\n".join([NOTICES["BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"], NOTICES["BSD-2-Clause", "bsd-grant bsd-source bsd-binary"]])
    assert licences.scan_licences(spark.createDataFrame([(apart,)], "text string")).first().licences == ["BSD-3-Clause", "BSD-2-Clause"]
