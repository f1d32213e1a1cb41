"""Byte-level BPE encoding and decoding of whole tables through a table of distinct words.

BPE never merges across the words its split pattern finds, so a word always has the same ids. Words
are counted over all texts; those seen most often, up to a fixed number, are encoded once each and
broadcast as one sorted table. Texts are then split again where they lie, each word's ids are joined
in by its position, and a word beyond the table is encoded once per slice of texts. No text is
shuffled. Decoding joins each id with its piece of bytes.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from farpoint.llm import text_arrays as ta
from farpoint.session import lineage_dir

TABLE_WORDS = 1 << 18
SPACE, LETTER, NUMBER, OTHER = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    out[WHITE_SPACE] = SPACE
    return out


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Vocabulary:
    """What Python workers need of a tokenizer, read once where the job is planned.

    ``data`` joins the bytes of every id's piece and ``bounds`` says where each starts. A worker
    loads the tokenizer itself, which takes far more memory, only where this is not enough.
    """

    definition: str
    data: np.ndarray = field(compare=False)
    bounds: np.ndarray = field(compare=False)
    special: dict[int, str] = field(compare=False)
    ranked: bool = field(compare=False)

    def ranks(self) -> dict[bytes, int]:
        spans = enumerate(zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()))
        return {self.data[a:b].tobytes(): i for i, (a, b) in spans if b > a and i not in self.special}


def read_vocabulary(definition: str) -> Vocabulary:
    """Reads a tokenizer's definition.

    Vocabulary files spell printable bytes as themselves and the others as code points from 256 on.
    ``ranked`` says that ids follow the order of merges, as in most byte-level vocabularies.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    tokenizer, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
    pieces = tokenizer.get_vocab(with_added_tokens=True)
    joined = [b""] * (max(pieces.values(), default=-1) + 1)
    for piece, i in pieces.items():
        joined[i] = bytes(spelled[c] for c in piece) if all(c in spelled for c in piece) else piece.encode()
    special = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
    found = Vocabulary(definition, np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)]), special, False)
    made = [model["vocab"]["".join(m).replace(" ", "")] for m in model["merges"]]
    ranked = not model.get("ignore_merges") and made == sorted(made) and min(made, default=0) >= 256
    return replace(found, ranked=ranked and len(found.ranks()) == len(made) + 256)


@lru_cache(maxsize=4)
def _word_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Encodes one word at a time.

    Where ids follow the order of merges, the ids alone say which pair merges first, and a plain
    rank encoder does the same several times faster.
    """
    if vocabulary.ranked:
        return Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.ranks(), special_tokens={}).encode_ordinary
    tokenizer = _tokenizer(vocabulary.definition)
    return lambda word: tokenizer.encode(word, add_special_tokens=False).ids


def split_words(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Words by the byte-level BPE pattern: the joined texts, their code points, word bounds and
    the number of words before each text.

    A word is a contraction, or a run of letters, numbers or other signs with one blank before it,
    or white space; the last blank before a run belongs to the run.
    """
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    kinds = _classes()[points]
    begins = np.zeros(len(points) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    heads = np.zeros(len(points) + 1, bool)
    heads[bounds] = True
    begins |= heads
    runs = np.flatnonzero(begins[:-1])
    runs = runs[(kinds[runs] != SPACE) & ~heads[runs]]
    runs = runs[kinds[runs - 1] == SPACE]
    begins[runs - 1] = True
    begins[runs[points[runs - 1] == 32]] = False
    quotes = np.flatnonzero((points == 39) & begins[:-1] & begins[1:] & ~heads[1:])
    for ending in CONTRACTIONS:
        found, tail = quotes, ending[1:]
        for step, letter in enumerate(tail, 1):
            found = found[found + step < len(points)]
            found = found[(points[found + step] == ord(letter)) & ~heads[found + step]]
        begins[found + 1] = False
        begins[found + len(ending)] = True
        quotes = np.setdiff1d(quotes, found)
    cuts = np.flatnonzero(begins)
    return joined, points, cuts, np.searchsorted(cuts, bounds)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of many stretches, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTable:
    """Ids of many words in three arrays: sorted word hashes, all ids, and where each word's start."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = ids[_ragged((np.cumsum(lengths) - lengths)[order], lengths[order])]
        self.bounds = np.append(0, np.cumsum(lengths[order]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each word, -1 where it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        row = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[row] == hashes, row, -1)


def _encode(texts: list[str], vocabulary: Vocabulary, table: WordTable) -> pa.ListArray:
    encode = _word_encoder(vocabulary)
    joined, points, cuts, words = split_words(texts)
    hashes = ta.span_hashes(points, cuts[:-1], cuts[1:])
    row = table.find(hashes)
    missing = np.flatnonzero(row < 0)
    new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
    spans = zip(cuts[missing[first]].tolist(), cuts[missing[first] + 1].tolist())
    found = [encode(joined[a:b]) for a, b in spans]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    extra = WordTable(new, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes)
    row[missing] = len(table.hashes) + which
    ids = np.concatenate([table.ids, extra.ids])
    starts = np.concatenate([table.bounds[:-1], extra.bounds[:-1] + len(table.ids)])
    lengths = np.concatenate([np.diff(table.bounds), np.diff(extra.bounds)])
    counts = lengths[row]
    out = ids[_ragged(starts[row], counts)]
    bounds = np.append(0, np.cumsum(counts))[words]
    marked = [i for i, text in enumerate(texts) if any(s in text for s in vocabulary.special.values())]
    if marked:  # a special token's own string cuts the text before words are split
        tokenizer, rows = _tokenizer(vocabulary.definition), np.split(out, bounds[1:-1])
        for i in marked:
            rows[i] = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        out, bounds = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
    return ta.lists(out.astype(np.int32), bounds)


class Codec:
    """Encodes and decodes text columns with one byte-level BPE tokenizer."""

    def __init__(self, spark, vocabulary: Vocabulary, words: WordTable):
        self.vocabulary = vocabulary
        self._words = spark.sparkContext.broadcast(words)

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids, as the tokenizer gives without adding special tokens.

        Null and empty texts have no ids.
        """
        vocabulary, words = self.vocabulary, self._words

        @ta.text_udf("array<int>")
        def build(column: pa.Array) -> pa.Array:
            parts = [_encode([t or "" for t in part.to_pylist()], vocabulary, words.value) for part in ta.slices(column)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        return build(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids, special tokens included; null for null.

        Bytes that are no valid UTF-8 become replacement characters; ids outside the vocabulary
        are an error.
        """
        pieces, bounds = self.vocabulary.data, self.vocabulary.bounds

        @ta.text_udf("string")
        def build(column: pa.Array) -> pa.Array:
            return pa.array(_decode(column, pieces, bounds), pa.string())

        return build(ids)


def _decode(column: pa.Array, pieces: np.ndarray, bounds: np.ndarray) -> Iterator[str | None]:
    for ids in column:
        if not ids.is_valid:
            yield None
            continue
        ids = ids.values.to_numpy(zero_copy_only=False)
        yield pieces[_ragged(bounds[ids], bounds[ids + 1] - bounds[ids])].tobytes().decode("utf-8", "replace")


def _count_words(texts: list[str]) -> pa.RecordBatch:
    joined, points, cuts, _ = split_words(texts)
    _, first, times = np.unique(ta.span_hashes(points, cuts[:-1], cuts[1:]), return_index=True, return_counts=True)
    first, times = first[times > 1], times[times > 1]
    words = [joined[a:b] for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist())]
    return pa.record_batch([pa.array(words, pa.string()), pa.array(times, pa.int64())], names=["word", "times"])


def frequent_words(docs: DataFrame, text: str = "text", size: int = TABLE_WORDS) -> DataFrame:
    """``word, times``: at most ``size`` words seen most often in all texts.

    Occurrences of a word that is alone in its slice of texts are not counted. Of words equally
    frequent at the border, none is taken.
    """
    lineage_dir(docs.sparkSession)
    ta.small_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column(0)):
                yield _count_words([t or "" for t in part.to_pylist()])

    counted = docs.select(text).mapInArrow(count, "word string, times bigint").groupBy("word").agg(F.sum("times").alias("times")).checkpoint()
    grade = F.floor(F.log2("times") * 16)
    grades = sorted(counted.groupBy(grade.alias("grade")).count().collect(), key=lambda r: -r["grade"])
    total, least = 0, float("inf")
    for row in grades:
        total += row["count"]
        if total > size:
            break
        least = row["grade"]
    return counted.filter(grade >= F.lit(least))


def fit_codec(docs: DataFrame, tokenizer_file: str, text: str = "text", size: int = TABLE_WORDS) -> Codec:
    """A codec whose word table holds the most frequent words of ``docs``; right for any text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = read_vocabulary(f.read())

    @ta.text_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return pa.array(map(_word_encoder(vocabulary), column.to_pylist()), pa.list_(pa.int32()))

    rows = frequent_words(docs, text, size).select("word", encode("word").alias("ids")).toArrow()
    words = rows["word"].to_pylist()
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, words)])
    lengths = pc.list_value_length(rows["ids"]).to_numpy().astype(np.int64)
    table = WordTable(ta.span_hashes(points, bounds[:-1], bounds[1:]), pc.list_flatten(rows["ids"]).to_numpy(), lengths)
    return Codec(docs.sparkSession, vocabulary, table)
