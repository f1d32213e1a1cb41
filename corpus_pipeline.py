"""From raw documents to token ids: the text operators in the order a training corpus needs them.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the same
columns, whatever else these hold; the last adds their tokens, in place of columns of the same names.
Null and empty texts are judged like any other text, documents without an id are never repeats of
others, and an empty table stays empty. Between stages documents are written as Parquet to the shared
checkpoint folder, so that a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import bpe, mixing, quality_model, quality_rules, simhash
from farpoint.llm.queries import GOOD_SCORE, text_form
from farpoint.session import scratch_path

MIXTURE_SHARE = 0.8


def drop_bad_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier, trained on the labels, does not reject."""
    model = quality_model.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.filter(model.score(F.col("text")) >= GOOD_SCORE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules."""
    rules = quality_rules.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "lang", "text")
    return rules.judge(whole).filter("kept").select("whole.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each(docs, width=3, bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps 80% of the tokens, taken where text forms, languages and sources are over-represented.

    No document is repeated, so ids stay unique; what small sources lack comes from their siblings.
    """
    levels = {"form": text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "doc_id", "text", "lang", "source")
    return mixing.plan_mixture(docs, levels, {}, share=MIXTURE_SHARE).select(whole).select("whole.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``token_ids``, their number, and whether they decode to the very same text."""
    codec = bpe.fit_codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.withColumn("token_ids", codec.encode(F.col("text")))
    same = codec.decode(F.col("token_ids")) == F.coalesce("text", F.lit(""))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).withColumn("round_trip", same)


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
