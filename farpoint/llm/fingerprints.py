"""Threshold-scaled sketches of documents.

A text's sketch holds the hash of every word shingle that falls below a fixed fraction of the hash
range. The same shingle is kept or left in every text alike, so the share of one sketch found in
another estimates containment even between a paragraph and a book, and the union of two sketches
is the sketch of both texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.llm import text_arrays as ta


def _limit(fraction: float) -> int:
    return int(min(fraction * 2**64, 2**64 - 1024))


def _sketches(data: np.ndarray, bounds: np.ndarray, fraction: float, width: int) -> pa.Array:
    starts, ends, words = ta.spans(data, bounds)
    hashes, first = ta.shingles(ta.span_hashes(data, starts, ends), words, width)
    text = ta.owners(words)[first]
    kept = hashes < np.uint64(_limit(fraction))
    if len(hashes):  # a text none of whose hashes is below the limit keeps its smallest
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        least = np.minimum.reduceat(hashes, heads)
        kept |= hashes == np.repeat(np.where(np.logical_or.reduceat(kept, heads), 0, least), np.diff(heads, append=len(hashes)))
    text, hashes = text[kept], (hashes[kept] >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return ta.lists(hashes[new], np.searchsorted(text[new], np.arange(len(bounds))))


def sketch(text: Column, fraction: float = 0.25, width: int = 5) -> Column:
    """Sorted ``array<bigint>`` of the distinct shingle hashes below ``fraction`` of the range.

    Words are separated by ASCII white space and compared as written. A text of fewer than
    ``width`` words has one shingle, its whole sequence. A text without a hash below the limit
    keeps its smallest, to tell texts apart, so only a null, empty or blank text has an empty sketch.
    Equal texts have equal sketches.
    """

    @ta.text_udf("array<bigint>")
    def build(column: pa.Array) -> pa.Array:
        return ta.by_slice(column, lambda data, bounds: _sketches(data, bounds, fraction, width))

    return build(text)


def merged(a: Column, b: Column, fraction: float = 0.25) -> Column:
    """The sketch of two texts together, from sketches of the given ``fraction``."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda h: h < F.lit(_limit(fraction) >> 1))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; null for an empty ``part``."""
    return F.size(F.array_intersect(part, whole)) / F.nullif(F.size(part), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated containment of the smaller text in the larger, 0 to 1.

    Two empty sketches are alike (1); an empty one is unlike any other (0).
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def text_likeness(
    a: Column, b: Column, a_text: Column, b_text: Column, fraction: float = 0.25, width: int = 5
) -> Column:
    """``likeness`` of two texts by their sketches ``a`` and ``b``, right for short texts too.

    A text without a hash below the limit has nothing to estimate from. Where either text is such a
    one, all shingles of both are compared.
    """
    limit = F.lit(_limit(fraction) >> 1)
    short = (F.get(a, F.lit(0)) >= limit) | (F.get(b, F.lit(0)) >= limit)
    exact = likeness(*[sketch(F.when(short, text), 1.0, width) for text in (a_text, b_text)])
    return F.when(short, exact).otherwise(likeness(a, b))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal numbers separated by blanks."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")
