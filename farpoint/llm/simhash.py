"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one of two
31-bit halves. The codewords of the Hamming code of length 31 are the anchors of a half: every
value lies within one bit of exactly one anchor. A fingerprint's home is that anchor; it is also
sent to every anchor within two bits (covering radius plus threshold), about 16 of 67 million. Two
linked fingerprints thus meet at the home of either, and only there are they compared in full.

Copies collapse to one fingerprint first. An anchor where many fingerprints meet is dealt out in
blocks, and the comparisons of its blocks to several tasks. A comparison of two blocks returns a
spanning star of each connected group in them, never all pairs, so links grow with the number of
fingerprints.

All tables here grow with the documents, so they are joined by shuffle: Spark would broadcast some of
them, and a broadcast table must fit into the driver.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from farpoint.llm.components import components
from farpoint.llm.text_arrays import lists, text_udf
from farpoint.session import lineage_dir

BLOCK = 1024
HOMES_PER_TASK = 4  # blocks of one anchor that a task compares with all others there
HALF_BITS = 31
MAX_BITS = 3


def _fingerprint(text: bytes | None, width: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)))) if len(words) > width else iter([b" ".join(words)])
    ones, total = np.zeros(64, np.int64), 0
    while len(h := np.fromiter(map(xxhash.xxh64_intdigest, islice(runs, 1 << 15), repeat(42)), np.uint64)):
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        total += len(h)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """SimHash of a text's word shingles as a signed ``bigint``.

    A-Z are lower-cased, words are separated by ASCII white space, every run of ``width`` words
    counts as often as it occurs, and each is hashed with XXH64 (seed 42). A bit is set when more
    than half of the hashes have it. A shorter text is one shingle; a null or blank one gives 0.
    """

    @text_udf("bigint")
    def build(column: pa.Array) -> pa.Array:
        return pa.array(map(partial(_fingerprint, width=width), column.cast(pa.binary()).to_pylist()), pa.int64())

    return build(text)


def _flips(syndrome: int) -> list[int]:
    """Bit changes leading from a value to the codewords within two bits of it, the nearest first."""
    bit = [0, *(1 << p for p in range(HALF_BITS))]
    pairs = [(p, p ^ syndrome) for p in range(1, HALF_BITS + 1) if p < p ^ syndrome and p != syndrome]
    return [bit[syndrome], *(bit[p] | bit[q] for p, q in pairs)] if syndrome else [0]


def _anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of both halves for each fingerprint, the homes first, and where each one's list starts."""
    flips = [np.array(_flips(s), np.int64) for s in range(HALF_BITS + 1)]
    out = []
    for half in (0, 1):
        part = prints >> (32 * half) & ((1 << HALF_BITS) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for p in range(HALF_BITS):  # a codeword's set positions cancel out
            syndrome ^= (part >> p & 1) * (p + 1)
        out.append([(x ^ flips[s]) | half << HALF_BITS for x, s in zip(part, syndrome)])
    rows = [np.concatenate([a[:1], b[:1], a[1:], b[1:]]) for a, b in zip(*out)]
    return np.concatenate([*rows, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, rows)])


@F.arrow_udf(ArrayType(LongType()))
def meeting_points(prints: pa.Array) -> pa.Array:
    return lists(*_anchors(prints.to_numpy(zero_copy_only=False)))


def _stars(homes: list[np.ndarray], guests: list[np.ndarray], bits: int) -> list[list[dict]]:
    out = []
    for a, b in zip(homes, guests):
        close = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= bits  # of signed numbers it would count the magnitude
        a, b, close = a[close.any(1)], b[close.any(0)], close[close.any(1)][:, close.any(0)]
        group, before = np.arange(len(a)), None
        while len(a) and not np.array_equal(group, before):
            before = group
            met = np.where(close, group[:, None], len(a)).min(axis=0)
            group = np.where(close, met[None, :], len(a)).min(axis=1)
        links = {(x, y) for x, y in [*zip(a.tolist(), a[group].tolist()), *(zip(b.tolist(), a[met].tolist()) if len(a) else ())] if x != y}
        out.append([{"a": x, "b": y} for x, y in links])
    return out


def links(prints: DataFrame, fp: str = "fp", bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints differing in at most ``bits`` bits.

    Every link returned is one of a chain of such pairs; chains are kept whole, single pairs within
    an already connected group are not listed.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"anchors are laid out for at most {MAX_BITS} differing bits")
    lineage_dir(prints.sparkSession)
    prints = prints.select(F.col(fp).alias("fp"))
    cells = prints.select("fp", F.posexplode(meeting_points("fp")).alias("place", "anchor"))
    homes = cells.filter("place < 2").select("anchor").distinct()
    met = cells.join(homes.hint("merge"), "anchor").checkpoint()
    sizes = met.groupBy("anchor").agg(F.count("*").alias("size")).filter("size > 1")
    dealt = met.join(sizes.hint("merge"), "anchor").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("fp"), "blocks"))
    guests = dealt.groupBy("anchor", "blocks", "block").agg(F.collect_list("fp").alias("guests"))
    guests = guests.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / HOMES_PER_TASK))))
    hosts = dealt.filter("place < 2").groupBy("anchor", "block").agg(F.collect_list("fp").alias("homes"))
    hosts = hosts.withColumn("part", F.floor(F.col("block") / HOMES_PER_TASK))

    @text_udf("array<struct<a: bigint, b: bigint>>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        both = [[x.values.to_numpy() for x in column] for column in (a, b)]
        return pa.array(_stars(*both, bits), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    meetings = hosts.select("anchor", "part", "homes").join(guests.select("anchor", "part", "guests").hint("merge"), ["anchor", "part"])
    return meetings.select(F.explode(compare("homes", "guests")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint, component`` for every row: the group of texts each belongs to.

    Texts are linked when their fingerprints differ in at most ``bits`` bits, and a component is
    all that links reach; it is named by its smallest key. Rows without a key get a fingerprint
    and the component of their fingerprint, null when no row that has a key is in it.
    """
    lineage_dir(docs.sparkSession)
    marked = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), width).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("key").alias("least"))
    groups = components(links(prints, "fp", bits)).withColumnRenamed("node", "fp")
    prints = prints.join(groups.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = prints.groupBy("component").agg(F.min("least").alias("name"))
    prints = prints.join(names.hint("merge"), "component").select("fp", "name")
    return marked.join(prints.hint("merge"), "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), F.col("name").alias("component"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose key names their component, one row each; rows without a key stay."""
    named = near_duplicates(docs, key, text, width, bits).filter(F.col(key) == F.col("component")).select(key)
    kept = docs.join(named.hint("merge"), key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.filter(F.col(key).isNull()))
