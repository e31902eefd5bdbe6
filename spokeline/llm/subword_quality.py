"""Document quality by supervised subword embeddings.

Words and short byte sequences are hashed to learned vectors, a document is the
average of its vectors, and a softmax layer tells accepted from rejected ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import (byte_windows, prepare, row_sums, span_hashes, text_slices,
                                  utf8_view, word_spans)

BUCKETS = 1 << 16
DIMENSIONS = 8
GRAM_WIDTHS = (2, 4)
#: Most labelled documents that training reads, spread evenly over all of them.
TRAINING_ROWS = 6000


def _features(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of concatenated texts, one kind at a time: buckets, and the
    number of features before each row."""
    for width in GRAM_WIDTHS:
        grams = byte_windows(data, rows, width) * np.uint32(0x9E3779B1) + np.uint32(width)
        yield (grams * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint16), rows
    starts, ends, words = word_spans(data, rows)
    found = span_hashes(data, starts, ends)
    yield (found >> np.uint64(48)).astype(np.uint16), words
    # Word pairs have two vectors: one for all words said twice in a row, one for the rest.
    again = np.zeros(len(found), dtype=np.uint16)
    again[1:] = found[1:] == found[:-1]
    again[words[:-1][words[:-1] < len(again)]] = 0
    yield again, words


@dataclass
class QualityModel:
    """``weights``: for each bucket, what its vector adds to the log odds of a
    document being accepted; ``bias``: the log odds of a document without features."""
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows) - 1)
        count = np.zeros(len(rows) - 1)
        for buckets, starts in _features(data, rows):
            total += row_sums(self.weights[buckets], starts)
            count += np.diff(starts)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6,
          least_steps: int = 15_000, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and the softmax layer by stochastic gradient descent.

    ``examples``: buckets, their share of the document's features, and the label.
    Without examples every document scores 0.5; with one class only, all are of it.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = max(epochs * len(examples), least_steps) if examples else 0
    for step in range(steps):
        if step % len(examples) == 0:
            order = draw.permutation(len(examples))
        buckets, share, label = examples[order[step % len(examples)]]
        pace = rate * (1 - step / steps)
        document = share @ vectors[buckets]
        logits = document @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        pull = layer @ error
        layer -= pace * np.outer(document, error)
        bias -= pace * 0.1 * error
        # The shares sum to one over some thousand features, so vectors need larger steps.
        vectors[buckets] -= pace * 20 * np.outer(share, pull)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality",
        max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` of the labelled documents, those with the
    smallest hashes of their ids. ``labels`` has ``doc_id`` and the label, 0 or 1."""
    chosen = (labels.where(F.col(label_column).isin(0, 1))
              .select("doc_id", F.col(label_column).cast("int").alias("wanted"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, rows = utf8_view(part.column("text"))
            kinds = list(_features(data, rows))
            buckets, shares = [], []
            for i in range(part.num_rows):
                found = np.concatenate([b[s[i]:s[i + 1]] for b, s in kinds])
                own, times = np.unique(found, return_counts=True)
                buckets.append(own.tobytes())
                shares.append((times / max(1, len(found))).astype(np.float32).tobytes())
            yield pa.record_batch({"wanted": part.column("wanted"), "buckets": pa.array(buckets, pa.binary()),
                                   "shares": pa.array(shares, pa.binary())})

    # The broadcast side has at most max_rows rows of two numbers.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "wanted")
            .mapInArrow(run, "wanted int, buckets binary, shares binary").collect())
    examples = sorted((bytes(r.buckets), bytes(r.shares), r.wanted) for r in rows)
    return train([(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32), y) for b, s, y in examples])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1, higher for documents more like the
    accepted ones. Null and empty texts get the score of a text without features.
    An existing column of that name is replaced."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = QualityModel(*shared.value)
        for batch in texts:
            parts = text_slices([pa.record_batch({"text": batch})])
            found = [own.scores(*utf8_view(part.column("text"))) for part in parts]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(run, "double")("text"))
