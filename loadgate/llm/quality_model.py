"""Quality of documents by a small convolutional network over their bytes, in numpy.

Filters slide over the bytes of the whole text. Their responses are max-pooled
within overlapping chunks, the chunks are combined by maximum and by mean, and a
small dense layer turns these and the text's length into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import whole_text
from loadgate.plans.tables import table

EMBEDDING, WIDTH, STRIDE, FILTERS, HIDDEN = 6, 8, 2, 32, 16
#: Filter positions per half chunk. Chunks are two halves long and start at each half.
HALF = 128
#: Bytes that the filters of one chunk see.
CHUNK_BYTES = (2 * HALF - 1) * STRIDE + WIDTH

#: Bounds of the training sample: labelled documents of each quality, and bytes of one of them.
SAMPLE_DOCUMENTS = {0: 1000, 1: 3000}
SAMPLE_BYTES = 1 << 16

#: Score from which a document counts as good.
THRESHOLD = 0.3


@dataclass
class Network:
    """Byte vectors, filters with biases, a hidden layer, and the weights and bias of the logistic unit."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        return cls(normal(256, EMBEDDING, scale=0.5), normal(WIDTH * EMBEDDING, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), normal(2 * FILTERS + 2, HIDDEN, scale=0.1), normal(HIDDEN, scale=0.3), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.hidden, self.weights, self.offset]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each position of the bytes; the last axis holds the filters."""
        vectors = self.bytes[data].reshape(*data.shape[:-1], -1)
        seen = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * EMBEDDING, axis=-1)[..., ::STRIDE * EMBEDDING, :]
        return seen.reshape(-1, WIDTH * EMBEDDING) @ self.filters

    def score(self, text: str, block: int = 256 * HALF * STRIDE) -> float:
        """The probability that a text is good. Long texts are read in blocks; an empty one is all padding."""
        data = np.frombuffer(text.encode(), np.uint8)
        positions = max(1, -(-(len(data) - WIDTH) // STRIDE) + 1)
        data = np.pad(data, (0, max(0, (positions - 1) * STRIDE + WIDTH - len(data))))
        halves = []
        for at in range(0, positions * STRIDE, block):
            found = self.responses(data[at:at + block + WIDTH - STRIDE])
            halves.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF), axis=0))
        halves = np.concatenate(halves)
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        features = self.features(np.maximum(chunks + self.bias, 0)[None], np.array([len(text.encode())]))
        return float(self.probability(np.maximum(features @ self.hidden, 0))[0])

    def features(self, chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Inputs of the hidden layer from pooled chunks of shape (documents, chunks, filters) and texts' bytes."""
        size = np.log1p(np.minimum(lengths, CHUNK_BYTES)).astype(np.float32)[:, None] / 4
        return np.concatenate([chunks.max(axis=1), chunks.mean(axis=1), size, np.ones_like(size)], axis=1)

    def probability(self, hidden: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset, -30, 30)))


def _chunks(text: bytes, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` chunks from anywhere in a text, padded with zeros."""
    data = np.frombuffer(text, np.uint8)
    out = np.zeros((n, CHUNK_BYTES), np.uint8)
    for row, start in zip(out, rng.integers(0, max(1, len(data) - CHUNK_BYTES + 1), n)):
        part = data[start:start + CHUNK_BYTES]
        row[:len(part)] = part
    return out


def train(texts: list[str], labels: list[int], epochs: int = 6, batch: int = 32, chunks: int = 3, rate: float = 0.01,
          seed: int = 0) -> Network:
    """Fit the network by Adam on the log loss with a falling rate; both classes weigh as often as they occur in the sample.

    Each pass sees ``chunks`` other chunks of each text. Gradients flow through
    the positions that won the pooling. Without texts, the result is untrained
    and scores near one half.
    """
    rng, net = np.random.default_rng(seed), Network.initial(seed)
    data, targets = [t.encode() for t in texts], np.array(labels, np.float32)
    lengths = np.array([len(t) for t in data])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            n = len(chosen)
            seen = np.stack([_chunks(data[i], chunks, rng) for i in chosen])
            found = net.responses(seen).reshape(n, chunks, -1, FILTERS)
            last = np.maximum(0, lengths[chosen] - WIDTH + STRIDE - 1) // STRIDE
            found[np.broadcast_to((np.arange(found.shape[2]) > last[:, None])[:, None], found.shape[:3])] = -np.inf
            won = found.argmax(axis=2)
            pooled = np.maximum(np.take_along_axis(found, won[:, :, None], axis=2)[:, :, 0] + net.bias, 0)
            features = net.features(pooled, lengths[chosen])
            hidden = np.maximum(features @ net.hidden, 0)
            error = (net.probability(hidden) - targets[chosen]) / n

            to_hidden = error[:, None] * net.weights * (hidden > 0)
            back = to_hidden @ net.hidden.T
            slope = np.repeat(back[:, None, FILTERS:2 * FILTERS] / chunks, chunks, axis=1)
            best = pooled.argmax(axis=1)[:, None]
            np.put_along_axis(slope, best, np.take_along_axis(slope, best, 1) + back[:, None, :FILTERS], 1)
            slope *= pooled > 0
            starts = won * STRIDE  # of the winning windows
            windows = np.take_along_axis(seen[:, :, None], (starts[..., None] + np.arange(WIDTH)), axis=3)
            vectors = net.bytes[windows].reshape(-1, FILTERS, WIDTH * EMBEDDING)
            flat = slope.reshape(-1, FILTERS)
            to_bytes = np.zeros_like(net.bytes)
            np.add.at(to_bytes, windows.reshape(-1), (flat[..., None] * net.filters.T).reshape(-1, EMBEDDING))
            gradients = [to_bytes, np.einsum("nf,nfw->wf", flat, vectors), flat.sum(axis=0), features.T @ to_hidden,
                         hidden.T @ error, error.sum(keepdims=True)]

            step += 1
            pace = rate * (1 - (step - 1) * batch / (epochs * (len(data) + batch)))
            for parameter, gradient, (mean, square) in zip(net.parameters(), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                parameter -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, for a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, most_documents: dict[int, int] = SAMPLE_DOCUMENTS,
                    most_bytes: int = SAMPLE_BYTES) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: at most ``most_documents`` of each quality, chosen by a hash of their ids.

    Held-out documents, null labels and documents of more than ``most_bytes`` bytes take no part.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").filter(~is_held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    chosen = None
    for quality, most in most_documents.items():
        some = known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").filter(
        F.octet_length("text") <= most_bytes).select("text", "quality", "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.text))
    return [r.text for r in rows], [r.quality for r in rows]


def quality_score(network: Network, text: Column) -> Column:
    """The score of each text."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t) for t in texts], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a network trained on the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    network = train(*training_sample(docs, table(spark, data_dir, "labels")))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(network, whole_text()).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
