"""Text hashes on regular texts, and samples whose size does not depend on that of the table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farpoint.llm import bpe, quality_rules, sampling
from farpoint.llm import text_arrays as ta

# Two words of 1,024 letters that agree in every sum of powers modulo 2^64 (each is the other's opposite).
REGULAR = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(1024)) for flip in (0, 1)]


def test_opposite_regular_texts_differ():
    data = np.frombuffer("".join(REGULAR).encode(), np.uint8)
    first, second = ta.span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert first != second
    again = ta.span_hashes(np.concatenate([data[5:9], data]), np.array([4]), np.array([1028]))
    assert again[0] == first


def test_regular_words_and_lines_are_told_apart(spark):
    docs = spark.createDataFrame([(1, " ".join(REGULAR)), (2, "\n".join([*REGULAR, REGULAR[0]]))], "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = bpe.fit_codec(docs, path).encode(F.col("text"))
    known = Tokenizer.from_file(path)
    for row in docs.select("text", ids.alias("ids")).collect():
        assert row.ids == known.encode(row.text, add_special_tokens=False).ids
    measured = docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: r.m.n_dup_lines for r in measured} == {1: 0, 2: 1}


def test_samples_of_huge_tables_are_not_empty(spark):
    huge = sampling._up_to(1500, 10_000_000_000)
    assert 1400 < (huge + (1 << 63)) / (1 << 64) * 10_000_000_000 < 1501
    rows = spark.range(5000).withColumn("kind", F.when(F.col("id") < 100, "rare").otherwise("common"))
    sizes = {r.kind: r["count"] for r in sampling.bounded_sample(rows, "id", 500, "kind").groupBy("kind").count().collect()}
    assert sizes["rare"] == 100 and 400 < sizes["common"] < 600
    assert sampling.bounded_sample(rows, "id", 10_000).count() == 5000
