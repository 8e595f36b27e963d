"""Rules for text quality: fixed limits on repetition, and a learned score.

The score is a logistic regression on hashed words, pairs of neighbouring words
and character trigrams.  It is fitted on a bounded sample of labelled rows, turned into a probability by
Platt scaling on a part of the sample kept apart, and compared with a fixed
threshold.  Texts are scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pitchspark.llm.labelled import Adam, sigmoid, training_rows
from pitchspark.llm.words import (
    WORD_KINDS,
    TextBlock,
    mix,
    span_hashes,
    text_blocks,
    word_hashes,
    word_spans,
)

FEATURE_BITS = 16  # for words, and as many again for word pairs and for trigrams
SAMPLE_ROWS = 4000
# Documents at least this likely to be of good quality are kept.
THRESHOLD = 0.5
# Fixed limits: fewest words, and the largest share of words in repeated windows.
FEWEST_WORDS = 10
REPEAT_WINDOW = 5
LARGEST_REPEAT = 0.2

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bytes that begin a code point in a word.
_WORD_CHARS = (WORD_KINDS != 0) & ((np.arange(256) & 0xC0) != 0x80)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A number for each code point, made of its UTF-8 bytes, and rows + 1 offsets into them."""
    first = np.flatnonzero((block.data & 0xC0) != 0x80)
    size = np.diff(np.append(first, len(block.data)))
    code = block.data[first].astype(np.uint64)
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        code[longer] |= block.data[first[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    return code, np.searchsorted(first, block.bounds)


def _features(block: TextBlock, words: np.ndarray, bounds: np.ndarray):
    """For words, word pairs and character trigrams: feature numbers, and each row's start and end."""
    pairs = words.copy()
    pairs[:-1] = mix(words[:-1] * np.uint64(3) + words[1:])
    code, row_codes = _characters(block)
    grams = code.copy()
    if len(code) > 2:
        grams[:-2] = mix(mix(mix(code[:-2]) + code[1:-1]) + code[2:])
    kinds = ((words, bounds, 1), (pairs, bounds, 2), (grams, row_codes, 3))
    for k, (hashes, rows, length) in enumerate(kinds):
        numbers = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) + (k << FEATURE_BITS)
        yield numbers, rows[:-1], np.maximum(rows[1:] - length + 1, rows[:-1])


@dataclass
class QualityModel:
    """Weights of the hashed features, and the scale and shift of the calibration."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def score(self, block: TextBlock, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row."""
        margin = np.full(len(block), self.bias)
        for numbers, starts, ends in _features(block, hashes, bounds):
            total = np.zeros(len(numbers) + 1)
            np.cumsum(self.weights[numbers], out=total[1:])
            margin += (total[ends] - total[starts]) / np.maximum(ends - starts, 1)
        return sigmoid(self.scale * margin + self.shift)


def _sparse_features(batches):
    for batch in batches:
        rows = []
        for block in text_blocks(batch.column(0)):
            starts, ends, bounds = word_spans(block)
            kinds = [*_features(block, word_hashes(block, starts, ends), bounds)]
            for r in range(len(block)):
                at, share = [], []
                for values, first, end in kinds:
                    p = values[first[r] : end[r]]
                    numbers, counts = np.unique(p, return_counts=True)
                    at.append(numbers.astype(np.int32))
                    share.append((counts / max(len(p), 1)).astype(np.float32))
                rows.append((np.concatenate(at).tobytes(), np.concatenate(share).tobytes()))
        at, share = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.binary()), pa.array(share, pa.binary()), batch.column(1)],
            ["at", "share", "label"],
        )


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; ``labels`` has doc_id and quality (1: good).

    Without any labelled document the model finds every text good.
    """
    sample = (
        training_rows(docs, labels, "quality", rows)
        .mapInArrow(_sparse_features, "at binary, share binary, label int")
        .toPandas()
    )
    weights, bias = np.zeros(3 << FEATURE_BITS), np.zeros(1)
    if sample["label"].nunique() < 2:
        return QualityModel(weights, 4.0 if sample.empty or sample["label"][0] else -4.0)
    at = [np.frombuffer(b, np.int32) for b in sample["at"]]
    share = [np.frombuffer(b, np.float32) for b in sample["share"]]
    label = sample["label"].to_numpy(np.float64)
    apart = np.arange(len(label)) % 5 == 0
    fitted = np.flatnonzero(~apart)
    row = np.repeat(np.arange(len(fitted)), [len(at[i]) for i in fitted])
    columns, values = np.concatenate([at[i] for i in fitted]), np.concatenate([share[i] for i in fitted])
    good = label[fitted]
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    adam = Adam([weights, bias], 0.3)
    for _ in range(80):
        margin = np.bincount(row, values * weights[columns], len(fitted)) + bias
        error = balance * (sigmoid(margin) - good) / len(fitted)
        adam.update([np.bincount(columns, values * error[row], len(weights)) + 1e-7 * weights, error.sum(keepdims=True)])
    margins = np.array([share[i] @ weights[at[i]] for i in np.flatnonzero(apart)]) + bias
    scale, shift = _platt(margins, label[apart])
    return QualityModel(weights, float(bias[0]), scale, shift)


def _platt(margins: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make sigmoid(scale * margin + shift) a probability."""
    good = label.sum()
    aim = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    line = np.array([1.0, 0.0])
    adam = Adam([line], 0.05)
    for _ in range(400):
        error = sigmoid(line[0] * margins + line[1]) - aim
        adam.update([np.array([(error * margins).mean(), error.mean()])])
    return float(line[0]), float(line[1])


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, its words in windows that the row holds at least twice."""
    n = len(hashes) - REPEAT_WINDOW + 1
    covered = np.zeros(len(hashes) + 1, np.int64)
    if n > 0:
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1 :])
        windows = span_hashes(hashes, at, at + REPEAT_WINDOW)
        # Windows of different rows never count as equal.
        windows ^= row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + REPEAT_WINDOW, -1)
    return _sums((np.cumsum(covered[:-1]) > 0).astype(np.int64), bounds)


def _repeated_lines(text: bytes) -> int:
    if b"\n" not in text:
        return 0
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with its text's counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` tells that a fixed limit is broken; such rows are not kept
    whatever their score.  A null text has no words, so it fails.  Columns of
    ``docs`` that are named like an added one are replaced.
    """
    added = StructType.fromDDL(f"{COUNTS}, base_failed boolean, score double, kept boolean")
    names = added.names
    docs = docs.drop(*names)
    where = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            parts = []
            for block in text_blocks(batch.column(where)):
                starts, ends, bounds = word_spans(block)
                hashes = word_hashes(block, starts, ends)
                n = np.diff(bounds)
                repeated = _repeated_words(hashes, bounds)
                failed = (n < FEWEST_WORDS) | (repeated > LARGEST_REPEAT * n)
                score = shared.value.score(block, hashes, bounds)
                parts.append(
                    (
                        n,
                        _sums(_WORD_CHARS[block.data], block.bounds),
                        _sums(_SYMBOLS[block.data], block.bounds),
                        np.array([_repeated_lines(block.text(r)) for r in range(len(block))], np.int64),
                        repeated,
                        failed,
                        score,
                        ~failed & (score >= threshold),
                    )
                )
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.array([])] * 8
            types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [*batch.schema.names, *names],
            )

    schema = StructType([*docs.schema.fields, *added.fields])
    return docs.mapInArrow(run, schema)

