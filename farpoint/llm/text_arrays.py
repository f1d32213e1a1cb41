"""Words of a whole Arrow text column at once, as NumPy arrays over its UTF-8 bytes.

Functions here work on ``data`` (the bytes of many texts, one after another) and ``bounds`` (where
each text starts, plus the end), so a task spends no Python call per word. Columns are processed
in slices of about half a megabyte; a text longer than that is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
BATCH_SETTING, DEFAULT_BATCH, TEXTS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A prime and a base for each of the two remainders that identify a span.
_FIELDS = ((2_147_483_647, 1_299_709_133), (2_147_483_629, 1_610_612_741))

# Byte classes: 0 white space, 1 letters, digits and everything beyond ASCII, 2 other symbols.
WORD_BYTES = np.array([0 if b in b" \t\n\v\f\r" else 1 for b in range(256)], dtype=np.uint8)
TOKEN_BYTES = np.array(
    [0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], dtype=np.uint8
)


def small_batches() -> None:
    """Lets Spark hand texts to Python a thousand at a time.

    Its default of 10,000 rows is made for numbers; as many texts would fill hundreds of megabytes
    in every task. A setting other than the default is left as it is.
    """
    spark = SparkSession.getActiveSession()
    if spark and spark.conf.get(BATCH_SETTING) == DEFAULT_BATCH:
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def text_udf(returns: str):
    """``arrow_udf`` for functions of long texts."""
    small_batches()
    return F.arrow_udf(returns)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a text column; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in order, in parts of at most ``size`` bytes or of one text."""
    bounds = text_bytes(column)[1]
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1)
        yield column.slice(start, end - start)
        start = end


def by_slice(column: pa.Array, work: Callable[[np.ndarray, np.ndarray], pa.Array]) -> pa.Array:
    """Applies ``work(data, bounds)`` to each slice and joins the results."""
    parts = [work(*text_bytes(part)) for part in slices(column)]
    return pa.concat_arrays(parts) if parts else work(*text_bytes(column))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, prime: int, base: int) -> np.ndarray:
    """The first ``size`` (a power of two) powers of ``base``, modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``symbols`` (bytes or code points), from running sums.

    A span is read as a polynomial, whose remainders by two primes make up the 62 bits. Sums modulo a
    power of two would be cheaper, but give some long regular texts and their opposites the same value.
    """
    size = 1 << max(19, (len(symbols) - 1).bit_length())
    whole = np.zeros(len(starts), np.uint64)
    values = symbols.astype(np.uint64) + np.uint64(1)
    small = int(values.max(initial=0)) * len(values) < 1 << 33  # sums of their products with remainders fit into 64 bits
    for prime, base in _FIELDS:
        up, down, p = _powers(size, prime, base), _powers(size, prime, pow(base, -1, prime)), np.uint64(prime)
        total = np.zeros(len(symbols) + 1, np.uint64)
        terms = values * up[: len(symbols)]
        np.cumsum(terms if small else terms % p, out=total[1:])
        whole = whole << np.uint64(31) | (total[ends] - total[starts]) % p * down[starts] % p
    return mix(whole)


def spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = WORD_BYTES):
    """Runs of bytes of one class other than white space: their starts, ends and bounds by text."""
    kinds = np.append(classes[data], np.uint8(0))
    edge = np.ones(len(kinds), bool)
    edge[1:] = kinds[1:] != kinds[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    kept = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][kept], edges[1:][kept]
    return starts, ends, np.searchsorted(starts, bounds)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` within each text."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text number of each item that ``bounds`` delimits."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(words: np.ndarray, bounds: np.ndarray, width: int, short: bool = True):
    """Hashes of all runs of ``width`` words of a text, with the position of each one's first word.

    With ``short``, a text of fewer words has one shingle, its whole sequence; else it has none.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(len(words))
    full = first + width <= ends
    if short:
        heads = bounds[:-1][np.diff(bounds) > 0]
        full[heads] = True
    first, ends = first[full], ends[full]
    padded = np.append(words, np.zeros(width, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for step in range(width):
        out = out * _MULTIPLIER + np.where(first + step < ends, padded[first + step], np.uint64(0))
    return mix(out), first


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
