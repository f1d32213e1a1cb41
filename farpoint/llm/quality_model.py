"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Tokens are runs of letters and digits or runs of other symbols. A text's features are the shares
of its tokens and token pairs, hashed into a fixed number of places; a token equal to the one
before it becomes a common "again" token, so that stuttering text is recognized in any vocabulary.
Scoring a text is one sparse dot product, read from a weight table of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm import text_arrays as ta
from farpoint.llm.sampling import bounded_sample
from farpoint.operators.models import join_model, settle

PLACES_LOG2 = 20
TRAINING_TEXTS = 6000
SCALE = 20.0


def _places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each token and of each pair it ends, and where each text's tokens start."""
    starts, ends, tokens = ta.spans(data, bounds, ta.TOKEN_BYTES)
    hashes = ta.span_hashes(data, starts, ends)
    before = np.roll(hashes, 1)
    before[tokens[:-1][np.diff(tokens) > 0]] = 0
    hashes, before = np.where(hashes == before, np.uint64(1), hashes), before
    pairs = ta.mix(before * np.uint64(3) + hashes)
    shift = np.uint64(64 - PLACES_LOG2)
    return (ta.mix(hashes) >> shift).astype(np.int32), (pairs >> shift).astype(np.int32), tokens


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good; a null, empty or blank text gets the base rate."""
        weights, bias = self.weights, self.bias

        def scores(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
            words, pairs, tokens = _places(data, bounds)
            total = ta.per_text(weights[words].astype(np.float64) + weights[pairs], tokens)
            return pa.array(1 / (1 + np.exp(-bias - SCALE * total / np.maximum(np.diff(tokens), 1))))

        @ta.text_udf("double")
        def build(column: pa.Array) -> pa.Array:
            return ta.by_slice(column, scores)

        return build(text)


def fit_ftrl(texts: list[np.ndarray], good: np.ndarray, epochs: int = 3, alpha: float = 0.5, beta: float = 0.1, l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Follow-the-regularized-leader over texts given as the places of their features.

    The last of the ``1 + 2**PLACES_LOG2`` coordinates is the bias. Without any text the model
    scores 0.5.
    """
    z, n = np.zeros((1 << PLACES_LOG2) + 1), np.zeros((1 << PLACES_LOG2) + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(texts)):
            place, count = np.unique(texts[k], return_counts=True)
            place = np.append(place, len(z) - 1)
            value = np.append(count * (2 * SCALE / max(1, len(texts[k]))), 1.0)
            w = weights(place)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - good[k]) * value
            z[place] += g - (np.sqrt(n[place] + g * g) - np.sqrt(n[place])) / alpha * w
            n[place] += g * g
    w = weights(np.arange(len(z)))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", size: int = TRAINING_TEXTS) -> QualityModel:
    """Fits the classifier on about ``size`` labelled texts (1 good, 0 bad), picked by key hash.

    The bound keeps what reaches the one training loop independent of the corpus; labels that are
    null or disagree for one key are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_good"), F.max(label).alias("_most"))
    known = settle(bounded_sample(known.filter("_good = _most").drop("_most"), key, size))

    def places(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        words, pairs, tokens = _places(data, bounds)
        return ta.lists(np.stack([words, pairs], axis=1).ravel(), 2 * tokens)

    @ta.text_udf("array<int>")
    def build(column: pa.Array) -> pa.Array:
        return ta.by_slice(column, places)

    rows = join_model(docs.select(key, text), known, key).select(key, "_good", build(text).alias("places")).toArrow()
    order = rows[key].to_numpy().argsort(kind="stable")
    texts = [row.values.to_numpy() for row in rows["places"]]
    return fit_ftrl([texts[i] for i in order], rows["_good"].to_numpy()[order])
