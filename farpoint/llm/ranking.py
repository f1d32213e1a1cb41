"""Ranking all documents for many queries at once, sharing what the queries have in common.

Queries of one domain repeat each other's terms. Their common term pairs are mined first, over and
over, until nothing is shared any more; that leaves a graph in which a query is a sum of a few shared
parts. For every block of documents each part's scores are added up once, and then summed along the
graph into the scores of all queries. A task keeps the best documents of each query it has seen, so
only a handful of rows per task and query are ranked in the end.

All arithmetic beyond a term's weight is in whole numbers, so results do not depend on how documents
are spread over tasks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm import text_arrays as ta

QUERIES_PER_PASS = 1024
DOCUMENTS_PER_BLOCK = 512
SCALE, LENGTH_SHARE = 1_000_000_000, 75
# Terms are runs of ASCII letters, digits and everything beyond ASCII.
TERM_BYTES = np.array([1 if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, A-Z lower-cased, and their bounds by text."""
    data, bounds = ta.text_bytes(texts)
    starts, ends, terms = ta.spans(data, bounds, TERM_BYTES)
    return ta.span_hashes(LOWER[data], starts, ends), terms


@dataclass
class SharedParts:
    """Queries as sums of shared parts.

    Symbols below ``len(terms)`` are terms; symbol ``len(terms) + i`` is the sum of the two symbols of
    ``pairs[i]``. ``queries`` lists, for each query, the symbols that it is the sum of.
    """

    terms: np.ndarray
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def mine_shared_parts(terms: np.ndarray, queries: list[list[int]]) -> SharedParts:
    """Replaces the pair of symbols that most queries share by a symbol of its own, while any is shared.

    Symbols that a query repeats stay repeated. Pair counts are kept up to date as queries change, so
    mining takes time in proportion to the terms of the queries times their length.
    """
    left = [Counter(q) for q in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, symbols in enumerate(left):
        for pair in combinations(sorted(symbols), 2):
            holders[pair].add(q)
    by_size: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for pair, where in holders.items():
        by_size[len(where)].add(pair)

    def change(pair: tuple[int, int], q: int, held: bool) -> None:
        where = holders[pair]
        by_size[len(where)].discard(pair)
        (where.add if held else where.discard)(q)
        by_size[len(where)].add(pair)

    pairs, size = [], max(by_size, default=0)
    while size > 1:
        if not by_size[size]:
            size -= 1
            continue
        a, b = pair = min(by_size[size])
        new = len(terms) + len(pairs)
        pairs.append(pair)
        for q in sorted(holders[pair]):
            symbols = left[q]
            times = min(symbols[a], symbols[b])
            for old in pair:
                symbols[old] -= times
                if not symbols[old]:
                    del symbols[old]
                    for other in [*symbols, *(o for o in pair if o > old)]:
                        change((min(old, other), max(old, other)), q, False)
            for other in symbols:
                change((other, new), q, True)
            symbols[new] = times
    return SharedParts(terms, pairs, [sorted(s.elements()) for s in left])


def read_queries(texts: list[str | None]) -> SharedParts:
    """The distinct terms of the query texts, and the parts that the queries share."""
    hashes, bounds = term_hashes(pa.array(texts, pa.string()))
    terms, which = np.unique(hashes, return_inverse=True)
    return mine_shared_parts(terms, [which[a:b].tolist() for a, b in zip(bounds, bounds[1:])])


def _counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of all terms in each text, and how often each of ``terms`` (sorted) occurs in it."""
    hashes, bounds = term_hashes(texts)
    place = np.searchsorted(terms, hashes)
    place[place == len(terms)] = 0
    known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
    cells = ta.owners(bounds)[known] * len(terms) + place[known]
    return np.diff(bounds), np.bincount(cells, minlength=len(texts) * len(terms)).reshape(len(texts), len(terms))


def _blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Batches in blocks of few documents and, unless a text is longer, of half a megabyte."""
    for batch in batches:
        start = 0
        for part in ta.slices(batch.column(text)):
            for at in range(0, len(part), DOCUMENTS_PER_BLOCK):
                some = part.slice(at, DOCUMENTS_PER_BLOCK)
                yield batch.slice(start + at, len(some)), some
            start += len(part)


def collection_statistics(docs: DataFrame, text: str, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 2, np.int64)
        for _, texts in _blocks(batches, 0):
            sizes, times = _counts(texts, terms)
            found += np.concatenate([[np.count_nonzero(sizes), sizes.sum()], np.count_nonzero(times, axis=0)])
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["place", "n"])

    totals = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select(text).mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect():
        totals[row.place] = row.n
    return int(totals[0]), int(totals[1]), totals[2:]


def _query_scores(parts: SharedParts, by_term: np.ndarray) -> np.ndarray:
    """Scores by query and document, from those by term and document, along the graph of parts."""
    sums = np.empty((len(parts.terms) + len(parts.pairs), by_term.shape[1]), np.int64)
    sums[: len(by_term)] = by_term
    for i, (a, b) in enumerate(parts.pairs, len(by_term)):
        np.add(sums[a], sums[b], out=sums[i])
    return np.array([sums[q].sum(axis=0) for q in parts.queries], np.int64).reshape(len(parts.queries), by_term.shape[1])


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each query, equal scores by ascending key."""
    order = np.lexsort((key, -score, query))
    sorted_queries = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries)
    return order[rank < top]


def _rank_pass(docs: DataFrame, key: str, text: str, texts: list[str | None], top: int) -> DataFrame:
    parts = read_queries(texts)
    n_docs, n_terms, holding = collection_statistics(docs, text, parts.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch, some in _blocks(batches, 1):
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            sizes, times = _counts(some, parts.terms)
            length = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * int(n) * n_docs // max(1, n_terms) for n in sizes], np.int64)
            by_term = weights[:, None] * (SCALE * times.T // (1000 * times.T + 8 * length))
            found = _query_scores(parts, by_term)
            if found.shape[1] > top:  # no document below a query's tenth best of this block can matter
                floor = np.partition(found, -top, axis=1)[:, -top][:, None]
                query, doc = np.nonzero((found >= floor) & (found > 0))
            else:
                query, doc = np.nonzero(found > 0)
            kept = [np.concatenate(pair) for pair in zip(kept, (query, keys[doc], found[query, doc]))]
            kept = [column[_best(*kept, top)] for column in kept] if len(kept[0]) else kept
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in kept], ["query", "key", "score"])

    known = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text)
    return known.mapInArrow(score, "query bigint, key bigint, score bigint")


def rank_documents(
    docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text", top: int = 10
) -> DataFrame:
    """The ``top`` documents of each query: ``query, rank, key, score``, best first, ties by smaller key.

    Scores are BM25-like: a term weighs more the fewer documents hold it, its repeats count less and
    less, and long documents need more of them. Documents that share no term with a query are not
    ranked, nor are those without a key; null and empty texts have no terms. Rows with a repeated key
    are documents of their own, and so are repeated queries.

    Queries pass through the driver, 1,024 at a time; each such pass reads the documents twice. Keys
    are whole numbers.
    """
    ta.small_batches()
    spark, name = docs.sparkSession, queries.schema[query]
    rows = queries.select(query, F.col(query_text).alias("_text")).toLocalIterator()
    result = None
    while batch := list(islice(rows, QUERIES_PER_PASS)):
        found = _rank_pass(docs, key, text, [r["_text"] for r in batch], top)
        by_query = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        found = found.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r[query]) for i, r in enumerate(batch)], f"query bigint, _name {name.dataType.simpleString()}")
        found = found.join(F.broadcast(names), "query").select(F.col("_name").alias(query), "rank", F.col("key").alias(key), "score")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.limit(0).select(F.lit(None).cast(name.dataType).alias(query), F.lit(0).alias("rank"), F.col(key).cast("bigint").alias(key), F.lit(0).cast("bigint").alias("score"))
    return result
