"""Licence recognition by known sentences and rules over their order.

Licence texts and notices are made of a few fixed sentences. Each sentence of a text is normalized and
looked up among the known ones; the identifiers found, in order, are then matched against rules, each
an ordered run of identifiers that stands for a licence. Rewrapped, recased or repunctuated notices
match; a sentence that merely mentions a licence does not.

Sentences and rules are tables. Those of common licences are below; callers may bring their own, of any
length, so that a new licence takes new rows and no code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.skew import look_up
from farpoint.session import lineage_dir

# Known sentences, normalized: lower case, other characters than letters and digits as one blank.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-spdx": "spdx license identifier apache 2 0",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-spdx": "spdx license identifier mit",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-spdx": "spdx license identifier gpl 3 0 or later",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-copy": "you should have received a copy of the gnu general public license along with this program",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v",
    "gpl-terms": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-terms": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "version-2": "either version 2 of the license or at your option any later version",
    "version-2-1": "either version 2 1 of the license or at your option any later version",
    "version-3": "either version 3 of the license or at your option any later version",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "reserved": "all rights reserved",
}

# Licence and the identifiers that must follow one another, the most telling rules first.
RULES = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-form",)),
    ("GPL-2.0", ("gpl-terms", "version-2")),
    ("LGPL-2.1", ("lgpl-terms", "version-2-1")),
    ("GPL-3.0", ("gpl-terms", "version-3")),
    ("GPL-3.0", ("gpl-free", "gpl-copy")),
    ("Apache-2.0", ("apache-header", "apache-use", "apache-copy")),
    ("GPL-3.0", ("gpl-free",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl3-spdx",)),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-spdx",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-spdx",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("all-rights-reserved", ("reserved",)),
)

# Known sentences go on after the colon (or semicolon) of "SPDX-License-Identifier:" and "free software:".
SENTENCE_END = r"(?:(?:[.!?]|(?<!(?i:licen[cs]e-identifier|free\s{1,9}software))[:;])+|\*/|-->)\s+"
LINE_START = r"\n[ \t]*(?:[#*/;-]+|\d+\.(?!\d))?[ \t\r]*"
# A blank line ends a sentence, except before an address, which notices set apart.
PARAGRAPH_END = r"\n{2,}(?!https?:)"
# Texts without any of these words are not searched for the common sentences.
HINT = r"(?i)licen[cs]e|permission|redistribut|free software|rights reserved"


BROADCAST_ROWS = 100_000


def common_sentences(spark: SparkSession) -> DataFrame:
    """``sentence_id, sentence`` of common licences."""
    return spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string")


def common_rules(spark: SparkSession) -> DataFrame:
    """``priority, licence, sentence_ids`` of common licences."""
    rows = [(i, licence, list(ids)) for i, (licence, ids) in enumerate(RULES)]
    return spark.createDataFrame(rows, "priority int, licence string, sentence_ids array<string>")


def _joinable(table: DataFrame) -> DataFrame:
    """A table to join texts with: broadcast where it is short enough."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def normalized(sentence: Column) -> Column:
    """Lower case, with one blank for whatever is neither a letter a-z nor a digit."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def readings(text: Column) -> Column:
    """The normalized sentences of a text, in order, once for each way to read it.

    Notices mostly have a line of their own, so lines are taken as they stand first. In the second
    reading sentences run over line ends up to the next blank line, as in a wrapped licence, and in
    the third over blank lines too; comment signs at the start of a line are dropped in both.
    """
    joined = F.regexp_replace(text, LINE_START, "\n")
    ends = (rf"{SENTENCE_END}|\n", f"{SENTENCE_END}|{PARAGRAPH_END}", SENTENCE_END)
    return F.array(*[F.transform(F.split(t, end), normalized) for t, end in zip((text, joined, joined), ends)])


def known_sentences(texts: DataFrame, sentences: DataFrame) -> DataFrame:
    """``digest, uses, found, longest`` of each text in ``texts (digest, text)`` that has known sentences.

    ``uses`` is the number of rows with that text, ``found`` holds the ids of its known sentences for each
    reading, and ``longest`` is the reading with most of them, the first of equals.
    """
    known = sentences.groupBy(normalized(F.col("sentence")).alias("sentence")).agg(F.min("sentence_id").alias("id"))
    parts = texts.select("digest", F.posexplode(readings(F.col("text"))).alias("reading", "parts"))
    parts = parts.select("digest", "reading", F.posexplode("parts").alias("place", "sentence")).join(_joinable(known), "sentence")
    parts = parts.groupBy("digest", "reading", "place", "id").agg(F.count(F.lit(1)).alias("uses"))
    every = parts.groupBy("digest").agg(F.max("uses").alias("uses"), F.array_sort(F.collect_list(F.struct("reading", "place", "id"))).alias("all"))
    ids = lambda reading: F.filter("all", lambda s: s["reading"] == reading)["id"]
    longest = F.reduce("found", F.array().cast("array<string>"), lambda most, ids: F.when(F.size(ids) > F.size(most), ids).otherwise(most))
    return every.select("digest", "uses", F.array(*map(ids, range(3))).alias("found")).withColumn("longest", longest)


def matched_rules(found: DataFrame, rules: DataFrame) -> DataFrame:
    """``digest, licences``: the licences whose rules match in ``found``, in order of priority.

    A match within a longer one doesn't count, so three BSD clauses aren't taken for two. Readings other
    than the longest add only matches with a sentence that the longest lacks.
    """
    most = rules.agg(F.max(F.size("sentence_ids"))).first()[0] or 1
    rules = rules.filter(F.size("sentence_ids") > 0).withColumn("first", F.col("sentence_ids")[0])
    runs = found.select("digest", "longest", F.posexplode("found").alias("reading", "ids")).withColumn("main", F.col("ids") == F.col("longest"))
    runs = runs.select("digest", "longest", "reading", "main", F.posexplode(F.transform("ids", lambda _, at: F.slice("ids", at + 1, most))).alias("start", "run"))
    matches = runs.withColumn("first", F.col("run")[0]).join(_joinable(rules), "first")
    matches = matches.filter(F.slice("run", F.lit(1), F.size("sentence_ids")) == F.col("sentence_ids"))
    matches = matches.withColumn("stop", F.col("start") + F.size("sentence_ids"))
    before = Window.partitionBy("digest", "reading").orderBy("start", F.desc("stop"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    matches = matches.withColumn("covered", F.coalesce(F.max("stop").over(before) >= F.col("stop"), F.lit(False)))
    adds = F.col("main") | (F.size(F.array_except("sentence_ids", "longest")) > 0)
    matches = matches.filter(~F.col("covered") & adds).groupBy("digest").agg(F.collect_set(F.struct("priority", "licence")).alias("all"))
    return matches.select("digest", F.array_distinct(F.array_sort("all")["licence"]).alias("licences"))


def scan_licences(
    docs: DataFrame, text: str = "text", sentences: DataFrame | None = None, rules: DataFrame | None = None, hint: str | None = HINT
) -> DataFrame:
    """``docs`` with ``licence``, ``licences`` and ``licence_sentences``; columns so named are replaced.

    ``licences`` are all licences recognized, in order of priority, ``licence`` the first of them or null,
    and ``licence_sentences`` the identifiers found. The arrays are empty for texts without known
    sentences, null and empty ones among them.

    ``sentences (sentence_id, sentence)`` and ``rules (priority, licence, sentence_ids)`` default to those of
    common licences. Only texts that match ``hint`` are searched; pass None where your sentences hold none
    of its words. Each distinct text is judged once, and the outcome joined back to all its copies.
    """
    spark = docs.sparkSession
    lineage_dir(spark)
    sentences = common_sentences(spark) if sentences is None else sentences
    rules = common_rules(spark) if rules is None else rules
    docs = docs.select(*[c for c in docs.columns if c not in ("licence", "licences", "licence_sentences")])
    searched = F.col(text).rlike(hint) if hint else F.col(text).isNotNull()
    docs = docs.withColumn("_digest", F.when(searched, F.sha2(text, 256)))
    found = known_sentences(docs.filter(searched).select(F.col("_digest").alias("digest"), F.col(text).alias("text")), sentences).checkpoint()
    # Sentences that only other readings hold follow those of the longest.
    ids = F.concat("longest", F.array_except(F.flatten("found"), F.col("longest")))
    judged = found.join(matched_rules(found, rules), "digest", "left")
    judged = judged.select(F.col("digest").alias("_digest"), "uses", "licences", ids.alias("licence_sentences"))
    others = [F.col(c) for c in docs.columns if c not in (text, "_digest")]
    scanned = look_up(docs, judged, "_digest", "uses", F.xxhash64(*(others or [F.col(text)])))
    none = F.array().cast("array<string>")
    return scanned.select(
        *[c for c in docs.columns if c != "_digest"],
        F.get("licences", F.lit(0)).alias("licence"),
        F.coalesce("licences", none).alias("licences"),
        F.coalesce("licence_sentences", none).alias("licence_sentences"),
    )
