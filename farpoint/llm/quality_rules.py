"""Rule-based quality filter whose cutoffs carry a guarantee on wrongly rejected texts.

Four shares are measured on each text: symbols, repeated lines, repeated word windows and capital
letters. In each stratum (a language, say), the cutoffs of all rules are tightened step by step, and
labelled texts show how many good ones the rules together would reject. An exact binomial test
accepts a step only when the true rate of false rejection is, with the given confidence, below the
limit. Steps are tested until one fails, which needs no correction, because their order never
depends on the texts they are tested on: it follows the bad texts and, where good ones abound, a
part of these set aside. Only the strata share out the confidence, so the guarantee holds for all at
once. A stratum without enough evidence rejects nothing by cutoffs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm import text_arrays as ta
from farpoint.operators.models import Settled, join_model, settle

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
CUTOFFS = tuple(round(0.95 - 0.05 * i, 2) for i in range(18)) + (0.07, 0.05, 0.03, 0.02)
MIN_WORDS = 50
MAX_REPEATED = 0.5
# Of the good texts, one in so many helps to order the steps, where the others are this many times what a test needs.
SET_ASIDE = 4
AMPLE = 3


def _flags(chosen: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chosen, np.uint8))


_IS_SYMBOL = _flags(SYMBOLS)
_IS_CAPITAL = _flags(bytes(range(65, 91)))
_STARTS_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)]) & (ta.WORD_BYTES > 0)


def _distinct_per_text(keys: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    first = np.unique(keys ^ ta.mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    return np.bincount(text[first], minlength=texts)


def _measure(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    texts = len(bounds) - 1
    starts, ends, words = ta.spans(data, bounds)
    line = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1]).astype(np.int64)
    stop = np.append(line[1:], len(data))
    stop = stop - ((stop > line) & (np.append(data, 0)[np.maximum(stop - 1, 0)] == 10))
    filled = np.searchsorted(starts, stop) > np.searchsorted(starts, line)
    line, stop = line[filled], stop[filled]
    line_text = np.searchsorted(bounds, line, side="right") - 1
    n_lines = np.bincount(line_text, minlength=texts)
    windows, first = ta.shingles(ta.span_hashes(data, starts, ends), words, 3, short=False)
    owner = ta.owners(words)[first]
    _, which, times = np.unique(windows ^ ta.mix(owner.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    again = np.zeros(len(starts) + 3, np.int8)
    for step in range(3):
        again[first[times[which] > 1] + step] = 1
    columns = (
        np.diff(words),
        ta.per_text(_STARTS_CHAR[data], bounds),
        ta.per_text(_IS_SYMBOL[data], bounds),
        n_lines - _distinct_per_text(ta.span_hashes(data, line, stop), line_text, texts),
        ta.per_text(again[: len(starts)], words),
        n_lines,
        ta.per_text(_IS_CAPITAL[data], bounds),
    )
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(COUNTS))


def measures(text: Column) -> Column:
    """Counts of a text as a struct of ``bigint``; all 0 for a null, empty or blank text.

    ``n_words``: runs without ASCII white space; ``word_chars``: code points in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a word; ``n_dup_lines``: those
    equal to an earlier line; ``n_repeat_words``: words in a window of three words that occurs at
    least twice; ``n_capitals``: A-Z.
    """

    @ta.text_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def build(column: pa.Array) -> pa.Array:
        return ta.by_slice(column, _measure)

    return build(text)


def surely_below(rejected: int, total: int, limit: float, error: float) -> bool:
    """Whether the exact (Clopper-Pearson) upper bound of ``rejected / total`` is at most ``limit``.

    True when so few rejections out of ``total`` would happen with probability ``error`` or less at
    a true rate of ``limit``.
    """
    if total == 0 or rejected >= total * limit:
        return False
    k = np.arange(rejected + 1)
    choose = lgamma(total + 1) - np.array([lgamma(i + 1) + lgamma(total - i + 1) for i in k])
    return float(np.exp(choose + k * np.log(limit) + (total - k) * np.log1p(-limit)).sum()) <= error


def least_total(limit: float, error: float) -> float:
    """Texts that ``surely_below`` needs when none of them is rejected."""
    return log(error) / log1p(-limit)


def pick_cutoffs(
    levels: np.ndarray, bad: np.ndarray, good: np.ndarray, aside: np.ndarray, limit: float, error: float
) -> dict[str, float]:
    """The accepted cutoffs by rule that gain most together; the loosest of equals, rules without use left out.

    Each row of ``levels`` stands for alike texts and has, for each rule, the index of the loosest of
    ``CUTOFFS`` that rejects them (their number if none does). ``bad``, ``good`` and ``aside`` count
    these texts; ``aside`` are good ones that only help to order the steps, unless ``good`` are few.
    """
    if good.sum() < AMPLE * least_total(limit, error):
        good, aside = good + aside, np.zeros_like(aside)
    steps, rejected = np.zeros(len(RULES), int), np.zeros(len(levels), bool)
    best, gain = steps.copy(), 0
    while True:
        # Next comes the rule, and how far it goes, that catches most bad texts for its steps and the good ones it costs.
        worth = np.zeros((len(RULES), len(CUTOFFS)))
        for r in range(len(RULES)):
            caught, lost = (np.cumsum(np.bincount(levels[:, r], n * ~rejected, len(CUTOFFS) + 1))[:-1] for n in (bad, aside))
            worth[r] = caught / (lost + np.maximum(np.arange(len(CUTOFFS)) + 1 - steps[r], 1) / len(CUTOFFS))
        rule, last = np.unravel_index(np.argmax(worth), worth.shape)
        accepted = worth[rule, last] > 0
        while accepted and steps[rule] <= last:
            steps[rule] += 1
            rejected |= levels[:, rule] < steps[rule]
            wrong, right = int(good[rejected].sum()), int(bad[rejected].sum())
            accepted = surely_below(wrong, int(good.sum()), limit, error)
            if accepted and right - wrong > gain:
                best, gain = steps.copy(), right - wrong
        if not accepted:
            return {r: CUTOFFS[n - 1] for r, n in zip(RULES, best) if n}


@dataclass(frozen=True)
class QualityRules:
    """Cutoffs by stratum, ready to judge texts."""

    cutoffs: Settled
    stratum: str

    def judge(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with the counts of ``measures``, ``base_failed`` and ``kept``.

        Columns of these names are replaced. The base rule fails texts of fewer than 50 words and
        those with over half of their words in repeated windows; ``kept`` is false for these and
        for texts above a cutoff of their stratum.
        """
        counted = docs.drop(*COUNTS, "base_failed", "kept").withColumn("_counts", measures(F.col(text)))
        counted = counted.withColumn("_stratum", F.coalesce(F.col(self.stratum).cast("string"), F.lit("")))
        judged = join_model(counted, self.cutoffs, "_stratum", "left")
        for c in COUNTS:
            judged = judged.withColumn(c, F.col(f"_counts.{c}"))
        above = [F.coalesce(_share(r) > F.col("_cutoffs")[r], F.lit(False)) for r in RULES]
        judged = judged.withColumn("base_failed", _base_failed())
        judged = judged.withColumn("kept", ~(F.col("base_failed") | F.greatest(*above)))
        return judged.drop("_counts", "_stratum", "_cutoffs")


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _level(share: Column) -> Column:
    """Index of the loosest cutoff that rejects a share; the number of cutoffs if none does."""
    return F.size(F.filter(F.lit(list(CUTOFFS)), lambda cutoff: share <= cutoff))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    limit: float = 0.01,
    confidence: float = 0.95,
) -> QualityRules:
    """Selects cutoffs so that, with ``confidence``, no stratum loses over ``limit`` of its good texts.

    All labelled texts count, save bad ones that the base rule rejects anyway. A null stratum is one of its own; labels that are null or disagree
    for a key are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_good"), F.max(label).alias("_most"))
    counted = docs.select(key, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"), measures(F.col(text)).alias("_c"))
    counted = counted.select(key, "_stratum", "_c.*").join(known.filter("_good = _most"), key)
    kind = F.when(F.col("_good") == 0, "bad").when(F.xxhash64(key) % SET_ASIDE == 0, "aside").otherwise("good")
    levels = F.array(*[_level(_share(r)) for r in RULES])
    alike = counted.filter((F.col("_good") == 1) | ~_base_failed()).groupBy("_stratum", levels.alias("levels"))
    alike = alike.agg(*[F.count(F.when(kind == k, 1)).alias(k) for k in ("bad", "good", "aside")])
    texts = F.collect_list(F.struct("levels", "bad", "good", "aside")).alias("texts")
    table = settle(alike.groupBy("_stratum").agg(texts, F.sum(F.col("good") + F.col("aside")).alias("total")))
    # Strata that no test could ever accept take no share of the confidence.
    error = (1 - confidence) / max(1, table.df.filter(F.col("total") >= least_total(limit, 1 - confidence)).count())

    @F.udf("map<string,double>")
    def pick(texts):
        return pick_cutoffs(*(np.array(x) for x in zip(*texts)), limit, error)

    return QualityRules(settle(table.df.select("_stratum", pick("texts").alias("_cutoffs"))), stratum)
