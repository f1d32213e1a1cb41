"""Jobs that run the text operators over a folder of tables.

Each takes ``(spark, tables_dir)`` and reads ``documents.parquet`` (and ``labels.parquet`` where it
learns) as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import bpe, language, licences, mixing, quality_model, quality_rules, ranking, simhash, skew, warc
from farpoint.session import scratch_path

GOOD_SCORE = 0.3


def _part(key: str, parts: int) -> Column:
    """A stable split of rows by the CRC-32 of their key's decimal digits."""
    return F.crc32(F.col(key).cast("string")) % parts


def text_form(text: Column) -> Column:
    """``short`` below 1,000 characters, ``article`` below 5,000, else ``long``; null texts are short."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "short").when(size < 5000, "article").otherwise("long")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, from models that never saw a quarter of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = _part("doc_id", 4) == 2
    models = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), models.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.entropy", "found.accepted")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mixture half as large again as the corpus.

    Articles and long texts weigh twice as much as short ones, languages and sources are equal, and
    no document is repeated more than four times.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.select("doc_id", text_form(F.col("text")).alias("form"), "lang", "source", mixing.estimated_tokens(F.col("text")).alias("tokens"))
    levels = {name: F.col(name) for name in ("form", "lang", "source")}
    weights = {"short": 1, "article": 2, "long": 2}
    return mixing.plan_mixture(docs, levels, weights, share=1.5, max_epochs=4, tokens=F.col("tokens")).select(docs)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences recognized in each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return licences.scan_licences(docs).select("doc_id", "licence", "licences", "licence_sentences")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = simhash.near_duplicates(docs, width=3, bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    codec = bpe.fit_codec(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good, from a classifier that never saw a fifth of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = _part("doc_id", 5) == 0
    model = quality_model.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    rules = quality_rules.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rules.judge(docs).select("doc_id", *columns)


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared terms, to find leaked items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return ranking.rank_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def archived_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None, date: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Each page as found in WARC archives written from the table: size and digest of its payload, and what it revisits."""
    path = archive_dir or scratch_path(spark, "warc")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, date)
    found = warc.read_pages(spark, path)
    found = found.select("record_id", "record_type", "refers_to", F.length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("digest")).checkpoint()
    uses = found.groupBy("refers_to").agg(F.count(F.lit(1)).alias("uses"))
    originals = found.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("size").alias("_size"), F.col("digest").alias("_digest"))
    found = skew.look_up(found, originals.distinct().join(uses, "refers_to"), "refers_to", "uses", F.col("record_id"))
    page = lambda record: F.nullif(F.split_part(F.col(record), F.lit(":"), F.lit(3)), F.lit("")).cast("bigint")
    return found.select(
        page("record_id").alias("page_id"),
        F.coalesce("size", "_size").alias("payload_bytes"),
        F.coalesce("digest", "_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
