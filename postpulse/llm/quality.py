"""A text quality score: logistic regression on hashed word n-grams, trained online.

Texts are words and runs of punctuation, and their features are single tokens
and pairs, hashed into a fixed number of weights. A pair of equal tokens is one
feature whatever the token, so that repetition is learned as such. Training
follows the regularised leader: every weight has its own learning rate, and
one that earns no more than the penalty stays at zero. A score is the sparse
dot product of the weights with the text's feature frequencies.
"""

from typing import Iterator, Optional, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import features

WEIGHT_BITS = 18
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
# White space separates; letters, digits and all of UTF-8 beyond ASCII are words, the rest punctuation.
KIND = np.array([
    0 if b == 32 or 9 <= b <= 13 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)
], dtype=np.uint8)
REPEAT = np.uint64(0x5EED)


def ngram_indices(text: bytes) -> np.ndarray:
    """Weight indices of all single tokens and pairs of a text, repeats included."""
    found = []
    for part in features.chunks(text):
        data = np.frombuffer(part, np.uint8)
        if len(data) == 0:
            continue
        _, tokens = features.runs(data, KIND)
        pairs = features.mixed(tokens[:-1] * np.uint64(3) + tokens[1:] * np.uint64(5))
        found += [tokens, np.where(tokens[:-1] == tokens[1:], REPEAT, pairs)]
    if not found:
        return np.zeros(0, np.int64)
    return (np.concatenate(found) & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64)


class FollowTheLeader:
    """Logistic regression whose weights follow from the sums of all gradients so far (FTRL-Proximal).

    Inputs are sparse: distinct indices with a value each. ``alpha`` and
    ``beta`` set the learning rates, ``l1`` and ``l2`` the penalties.
    """

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / rate)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = (1.0 / (1.0 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.squares[at] + gradient * gradient
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.alpha * weights
        self.squares[at] = grown


SCALE = 10.0


def _frequencies(text: Optional[str]) -> Tuple[np.ndarray, np.ndarray]:
    at, count = np.unique(ngram_indices((text or "").encode("utf-8", "surrogatepass")), return_counts=True)
    # The last weight is the intercept, which alone scores an empty text.
    return np.append(at, 1 << WEIGHT_BITS), np.append(count * (SCALE / max(1, count.sum())), 1.0)


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) with ``labels`` (doc_id, quality of 0 or 1).

    At most ``documents`` labelled rows are used, those with the smallest
    hashes of their id. They pass one task as a stream, in one order whatever
    the partitioning. Rows with a null id or label teach nothing, and without
    any rows every text scores 0.5.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna()
        .select("doc_id", "label", order.alias("place")).orderBy("place", "doc_id", "label").limit(documents)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader((1 << WEIGHT_BITS) + 1)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                model.learn(*_frequencies(text), label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()])], ["weights"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stream = rows.repartition(1).sortWithinPartitions("place", "doc_id", "text", "label").select("text", "label")
    learned = stream.mapInArrow(run, "weights binary").first()
    return np.frombuffer(learned[0], np.float32).astype(np.float64) if learned else np.zeros((1 << WEIGHT_BITS) + 1)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Column of scores from 0 to 1, higher where a label of 1 is likelier; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            at = ngram_indices((text or "").encode("utf-8", "surrogatepass"))
            out[i] = weights[-1] + (SCALE * weights[at].mean() if len(at) else 0.0)
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(out, -30, 30))))

    return score(text)
