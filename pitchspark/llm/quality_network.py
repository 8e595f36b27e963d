"""A quality score from word vectors made by random indexing.

Every word has a fixed random index vector, and its context vector is the sum
of its neighbours' index vectors over the whole corpus.  A document is the mean
of its words' context vectors; a two-layer network scores it, and a temperature
fitted on documents kept apart turns the score into a probability.

Words are hashed to ``1 << WORD_BITS`` rows, so the vectors have a fixed size,
and tasks send one sum per row and dimension however much text they read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.labelled import Adam, sigmoid, training_rows
from pitchspark.llm.words import WORD_KINDS, TextBlock, text_blocks, word_hashes, word_spans

WORD_BITS = 14
DIMENSIONS = 32
NONZEROS = 4  # places of an index vector that are 1 or -1
HIDDEN = 24
SAMPLE_ROWS = 8000

# Letters and digits make words, and so do runs of other characters.
_KINDS = WORD_KINDS.copy()
for _c in range(33, 127):
    if not chr(_c).isalnum():
        _KINDS[_c] = 2

_random = np.random.default_rng(11)
_PLACES = _random.integers(0, DIMENSIONS, (1 << WORD_BITS, NONZEROS))
_SIGNS = _random.choice([-1, 1], (1 << WORD_BITS, NONZEROS))


def _word_rows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_spans(block, _KINDS)
    return (word_hashes(block, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds


def _contexts(batches):
    sums = np.zeros((1 << WORD_BITS) * DIMENSIONS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            rows, bounds = _word_rows(block)
            doc = np.repeat(np.arange(len(block)), np.diff(bounds))
            beside = np.flatnonzero(doc[1:] == doc[:-1])
            for word, neighbour in ((beside, beside + 1), (beside + 1, beside)):
                for k in range(NONZEROS):
                    at = rows[word] * DIMENSIONS + _PLACES[rows[neighbour], k]
                    np.add.at(sums, at, _SIGNS[rows[neighbour], k])
    sums = sums.reshape(-1, DIMENSIONS)
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(sums[used, d]) for d in range(DIMENSIONS))],
        ["word", *(f"d{d}" for d in range(DIMENSIONS))],
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word rows over all texts, scaled to length 1."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = (
        docs.select("text")
        .mapInArrow(_contexts, "word long, " + ", ".join(f"{n} long" for n in names))
        .groupBy("word")
        .agg(*[F.sum(n).alias(n) for n in names])
        .toPandas()
    )
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    vectors[sums["word"]] = sums[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Each row's mean word vector; zeros without words."""
    rows, bounds = _word_rows(block)
    out = np.zeros((len(block), vectors.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(vectors[rows], bounds[:-1][filled], axis=0)
        out[filled] /= np.diff(bounds)[filled, None]
    return out


@dataclass
class QualityNetwork:
    """Word vectors, the two layers that score their mean, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(pooled) / self.temperature)


def _pooled(vectors):
    def run(batches):
        for batch in batches:
            rows = [r.tobytes() for b in text_blocks(batch.column(0)) for r in pool(b, vectors.value)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["pooled", "label"])

    return run


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityNetwork:
    """Word vectors from all of ``docs``; the network from at most ``rows`` labelled ones.

    ``labels`` has doc_id and quality (1: good).  Without labelled documents of
    both kinds the score is that of the only kind, or one half.
    """
    vectors = word_vectors(docs)
    sample = (
        training_rows(docs, labels, "quality", rows)
        .mapInArrow(_pooled(docs.sparkSession.sparkContext.broadcast(vectors)), "pooled binary, label int")
        .toPandas()
    )
    random = np.random.default_rng(3)
    layers = [
        random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    net = QualityNetwork(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), layers)
    label = sample["label"].to_numpy(np.float64)
    if len(set(label)) < 2:
        layers[2][:] = 0
        layers[3][:] = 0 if not len(label) else 4 if label[0] else -4
        return net
    x = np.stack([np.frombuffer(b, np.float32) for b in sample["pooled"]]).astype(np.float64)
    apart = np.arange(len(label)) % 5 == 0
    net.mean, net.spread = x[~apart].mean(axis=0), x[~apart].std(axis=0) + 1e-6
    _train(net, x[~apart], label[~apart], random)
    logits = net.logits(x[apart])
    temperatures = np.geomspace(0.2, 20, 60)
    losses = [np.logaddexp(0, np.where(label[apart] == 1, -logits, logits) / t).mean() for t in temperatures]
    net.temperature = float(temperatures[int(np.argmin(losses))])
    return net


def _train(net: QualityNetwork, x: np.ndarray, label: np.ndarray, random, epochs: int = 40) -> None:
    w1, b1, w2, b2 = net.layers
    x = (x - net.mean) / net.spread
    adam = Adam(net.layers, 0.005)
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(order), 64):
            part = order[at : at + 64]
            hidden = np.maximum(x[part] @ w1 + b1, 0)
            error = (sigmoid(hidden @ w2 + b2) - label[part]) / len(part)
            back = np.outer(error, w2) * (hidden > 0)
            adam.update([x[part].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)])


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """(doc_id, score): how likely each text is of good quality, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in batches:
            net = shared.value
            scores = [net.score(pool(b, net.vectors)) for b in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
