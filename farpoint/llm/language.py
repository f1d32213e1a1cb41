"""Language identification with interpolated Kneser-Ney character models.

Each language's model predicts a letter from up to three letters before it in the word. Letter
sequences are packed into 64-bit keys; all languages share sorted key arrays with one column of
log-probabilities each, so a text is scored with one binary search per letter. The language with the
lowest cross-entropy per letter wins. How far entropies of genuine texts stray is measured on
labelled texts left out of training, and a text beyond that is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm import text_arrays as ta
from farpoint.llm.sampling import bounded_sample

ORDER = 4
TRAINING_TEXTS = 1500
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each UTF-16 unit, 0 for anything else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x10000)], np.uint64)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of each letter with the letters before it in its word, and of each word's end.

    Returned with their bounds by text. A run never reaches over a word's start.
    """
    units = [t.encode("utf-16-le") + b"\0\0" for t in texts]
    bounds = np.cumsum([0, *(len(u) // 2 for u in units)])
    last = _letters()[np.frombuffer(b"".join(units), np.uint16)]
    keys, before = last.copy(), last
    inside = np.ones(len(last), bool)
    for step in range(1, ORDER):
        before = np.concatenate([np.zeros(1, np.uint64), before[:-1]])
        inside &= before > 0
        keys |= np.where(inside, before, np.uint64(0)) << np.uint64(16 * step)
    scored = np.flatnonzero(keys)
    return keys[scored], np.searchsorted(scored, bounds)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return row, (table[row] == keys if len(table) else np.zeros(len(keys), bool))


@dataclass
class _Level:
    """One length of runs: final log-probabilities of known runs, and what a known start leaves to shorter ones."""

    runs: np.ndarray
    log_p: np.ndarray
    starts: np.ndarray
    log_rest: np.ndarray


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over shared sorted keys."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language the distinct packed runs and how often each occurs."""
        self.languages = sorted(counts)
        self.levels: list[_Level] = []
        if not counts:
            return
        tables = [counts[lang] for lang in self.languages]
        lengths = [tables]
        for length in range(ORDER - 1, 0, -1):  # a shorter run counts the different runs it ends
            short = np.uint64((1 << 16 * length) - 1)
            tables = [np.unique(runs & short, return_counts=True) for runs, _ in tables]
            lengths.append(tables)
        letters = len(np.unique(np.concatenate([runs for runs, _ in tables])))
        self.floor = -np.log(letters + 1.0)
        for length, tables in enumerate(reversed(lengths), 1):
            self.levels.append(self._level(length, tables))
        self.limits = np.zeros((len(self.languages), 2))
        self.limits[:, 1] = np.inf

    def _level(self, length: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> _Level:
        runs = np.unique(np.concatenate([r for r, _ in tables]))
        starts = np.unique(runs >> np.uint64(16))
        log_rest = np.zeros((len(starts), len(tables)))
        shorter = self._shorter(runs, length)
        log_p = np.empty_like(shorter)
        for column, (own, times) in enumerate(tables):
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            start = np.searchsorted(starts, own >> np.uint64(16))
            total = np.bincount(start, times, len(starts))
            kinds = np.bincount(start, minlength=len(starts))
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            log_rest[:, column] = np.log(rest)
            p = rest[np.searchsorted(starts, runs >> np.uint64(16))] * np.exp(shorter[:, column])
            p[np.searchsorted(runs, own)] += (times - discount) / total[start]
            log_p[:, column] = np.log(p)
        return _Level(runs, log_p.astype(np.float32), starts, log_rest.astype(np.float32))

    def _shorter(self, runs: np.ndarray, length: int) -> np.ndarray:
        if length == 1:
            return np.full((len(runs), len(self.languages)), self.floor)
        return self.log_p(runs & np.uint64((1 << 16 * (length - 1)) - 1), length - 1).astype(np.float64)

    def log_p(self, runs: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log-probability of each run's last letter after the others, a column per language."""
        if length == 0:
            return np.full((len(runs), len(self.languages)), self.floor, np.float32)
        level = self.levels[length - 1]
        row, known = _find(level.runs, runs)
        out = level.log_p[row]
        new = runs[~known]
        if len(new):
            start, begun = _find(level.starts, new >> np.uint64(16))
            rest = np.where(begun[:, None], level.log_rest[start], np.float32(0))
            out[~known] = rest + self.log_p(new & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter under each language, and the number of letters and word ends."""
        runs, bounds = letter_runs(texts)
        log_p = self.log_p(runs)
        count = np.diff(bounds)
        total = np.stack([ta.per_text(log_p[:, i], bounds) for i in range(len(self.languages))], axis=1)
        return np.abs(total) / np.maximum(count, 1)[:, None], count

    def predict(self, texts: list[str]) -> pa.StructArray:
        entropy, count = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(-(entropy - least[:, None]) * np.minimum(count, 50)[:, None]).sum(axis=1)
        usual, margin = self.limits[best].T
        none = [i for i in np.flatnonzero(count == 0) if not any(map(str.isalpha, texts[i]))]
        language = np.array(self.languages, object)[best]
        language[none], score[none] = UNKNOWN, 0.0
        accepted = (least - usual) * np.sqrt(count) <= margin
        accepted[count == 0] = False
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(score), pa.array(least), pa.array(accepted)],
            names=["language", "score", "entropy", "accepted"],
        )

    def identify(self, text: Column) -> Column:
        """Struct of ``language``, ``score`` (0 to 1), ``entropy`` per letter and ``accepted``.

        A null text or one without a letter is ``und`` with score 0. ``accepted`` is false for
        texts unlike any labelled one of their language. Without any trained language every text
        is ``und``.
        """
        models = self

        @ta.text_udf("language string, score double, entropy double, accepted boolean")
        def build(column: pa.Array) -> pa.Array:
            if not models.languages:
                rows = [{"language": UNKNOWN, "score": 0.0, "entropy": 0.0, "accepted": False}] * len(column)
                return pa.array(rows, pa.struct([("language", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("accepted", pa.bool_())]))
            parts = [models.predict([t or "" for t in part.to_pylist()]) for part in ta.slices(column)]
            return pa.concat_arrays(parts) if parts else models.predict([])

        return build(text)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language = pa.table(batch).group_by("lang").aggregate([("text", "list")]).to_pylist()
        for row in by_language:
            runs, times = np.unique(letter_runs([t or "" for t in row["text_list"]])[0].view(np.int64), return_counts=True)
            yield pa.record_batch([pa.array([row["lang"]] * len(runs), pa.string()), pa.array(runs), pa.array(times)], names=["lang", "run", "times"])


def train(docs: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text", size: int = TRAINING_TEXTS, rejected: float = 0.005) -> CharacterModels:
    """Fits one model for each value of ``lang`` on about ``size`` texts of it, picked by key hash.

    A fifth of them is kept back to measure how entropies vary; ``rejected`` is the share of
    genuine texts that may end up not accepted. Rows with a null language teach nothing.
    """
    picked = bounded_sample(docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")), "key", size, "lang")
    aside = F.pmod(F.xxhash64("key", F.lit("kept back")), F.lit(5)) == 0
    ta.small_batches()
    counted = picked.filter(~aside).select("lang", "text").mapInArrow(_count_runs, "lang string, run bigint, times bigint")
    table = counted.groupBy("lang", "run").agg(F.sum("times").alias("times")).toPandas()
    counts = {}
    for name, rows in table.groupby("lang"):
        runs = rows["run"].to_numpy().view(np.uint64)
        order = np.argsort(runs)
        counts[name] = (runs[order], rows["times"].to_numpy()[order])
    models = CharacterModels(counts)
    if not counts:
        return models
    known = F.col("found.language") == F.col("lang")
    spread = picked.filter(aside).select("lang", models.identify(F.col("text")).alias("found"), F.length("text").alias("size")).filter(known)
    spread = spread.select("lang", "found.entropy", "size").toPandas()
    for i, name in enumerate(models.languages):
        rows = spread[spread["lang"] == name]
        if len(rows) >= 20:
            usual = float(rows["entropy"].median())
            models.limits[i] = usual, 1.25 * float(((rows["entropy"] - usual) * np.sqrt(rows["size"])).quantile(1 - rejected))
    return models
