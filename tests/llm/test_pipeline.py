"""The corpus pipeline's stages on odd rows made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("n_words", "kept", "epoch", "component", "fingerprint", "score")


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    odd = [(None, "text without an id " * 20, "en", None, 1), (10**9, None, None, "web", None), (10**9 + 1, "", "en", "web", 0), (10**9 + 2, "long " * 50_000, "en", "web", 250_000)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    return docs.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in CLASHING])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_all_columns_of_what_they_keep(spark, docs, tables_dir, name, stage):
    kept = stage(spark, docs, tables_dir)
    assert set(docs.columns) <= set(kept.columns)
    rows = kept.select(docs.columns).collect()
    known = {tuple(r) for r in docs.collect()}
    assert rows and {tuple(r) for r in rows} <= known
    assert len(rows) == len({r.doc_id for r in rows})
    assert name != "tokens" or len(rows) == len(known)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_tables_stay_empty(spark, docs, tables_dir, name, stage):
    assert stage(spark, docs.limit(0), tables_dir).count() == 0
