"""Text quality from random-indexing word vectors and a small neural network.

A token is a run of characters of one kind: lower case, upper case, digits or signs.
Every token has a fixed random index vector; its context vector is the sum of the index
vectors of its neighbours in all documents, so tokens used alike get alike vectors.  A document
is the mean of its tokens' vectors.  A network of two layers turns that into a
probability, which a temperature fitted on documents set apart makes honest.

Bounds: the network is learned from about ``SAMPLE`` labelled documents.
Tokens share ``SLOTS`` vectors by hash, so the model has the same size on any corpus.

Defined results: a null or empty text gets the score of a document without tokens.  Labels
that are null or belong to no document are ignored; without both kinds of labels every
score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import map_batches, slices
from epicurve.llm.shingles import Powers, scramble

SAMPLE = 20_000
SLOTS = 1 << 15
SIZE = 32
WINDOW = 2
HIDDEN = 16
EPOCHS = 60
SLICE = 500_000

LOWER, UPPER, DIGIT, SIGN, SPACE = range(5)


def kinds_of_bytes() -> np.ndarray:
    """The kind of each byte of UTF-8; bytes beyond ASCII count as lower-case letters."""
    kinds = np.full(256, SIGN, np.uint8)
    kinds[128:] = LOWER
    kinds[ord("a") : ord("z") + 1] = LOWER
    kinds[ord("A") : ord("Z") + 1] = UPPER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[:33] = SPACE
    return kinds


class Tokens:
    """Cuts texts into tokens and gives each the slot of its vector."""

    def __init__(self):
        self.powers, self.kinds = Powers(), kinds_of_bytes()

    def slots(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all tokens in a row, and where each text's tokens begin."""
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        letters = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
        self.powers.reach(len(letters))
        kind = self.kinds[letters]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        begin, end = edges, np.append(edges[1:], len(letters))
        filled = kind[begin] != SPACE
        begin, end = begin[filled], end[filled]
        sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * self.powers.up[: len(letters)])
        names = scramble((sums[end - 1] - sums[begin - 1]) * self.powers.down[begin])
        # Upper case and digits count by length, whatever they spell.
        shapes = scramble((kind[begin].astype(np.uint64) << np.uint64(32)) + (end - begin).astype(np.uint64))
        names = np.where(np.isin(kind[begin], (UPPER, DIGIT)), shapes, names)
        starts = np.cumsum([1] + [len(c) + 1 for c in coded])
        return (names % np.uint64(SLOTS)).astype(np.int64), np.searchsorted(begin, starts)


def index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same in every task."""
    return np.random.default_rng(7).choice([-1.0, 0.0, 1.0], (SLOTS, SIZE), p=[0.1, 0.8, 0.1])


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors by slot, summed over all texts; a slot they lack has its index vector."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, index = Tokens(), index_vectors()
        sums, seen = np.zeros((SLOTS, SIZE)), np.zeros(SLOTS, bool)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts, SLICE):
                slots, _ = tokens.slots(texts[a:b])
                seen[slots] = True
                near = np.zeros((len(slots), SIZE))
                for d in range(1, WINDOW + 1):
                    near[d:] += index[slots[:-d]]
                    near[:-d] += index[slots[d:]]
                for i in range(SIZE):
                    sums[:, i] += np.bincount(slots, near[:, i], SLOTS)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(sums[at, i]) for i in range(SIZE)]], ["slot", *names])

    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select("text").mapInArrow(count, "slot bigint, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = index_vectors()
    if found.num_rows:
        vectors[found.column("slot").to_numpy()] = np.stack([found.column(n).to_numpy() for n in names], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str], tokens: Tokens, vectors: np.ndarray) -> np.ndarray:
    """The mean token vector of each text, and a last figure that grows with its length."""
    slots, starts = tokens.slots(texts)
    n = np.diff(starts)
    out = np.zeros((len(texts), SIZE + 1))
    some = n > 0
    if some.any():
        out[some, :SIZE] = np.add.reduceat(vectors[slots], starts[:-1][some], axis=0) / n[some, None]
    out[:, SIZE] = np.log1p(n) / 10
    return out


@dataclass
class Network:
    """A hidden layer, an output and a temperature, on standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw(x) / self.temperature)

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> Network:
        """Adam on the cross-entropy; a fifth of the rows is set apart for the temperature."""
        random = np.random.default_rng(11)
        share = float(y.mean()) if len(y) else 0.5
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        shapes = [(SIZE + 1, HIDDEN), (HIDDEN,), (HIDDEN, 1), (1,)]
        weights = [random.normal(0, s[0] ** -0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        if not 0 < share < 1 or not len(y):
            return Network(np.zeros(SIZE + 1), np.ones(SIZE + 1), [w * 0 for w in weights[:3]] + [np.array([bias])])
        weights[3][:] = bias
        network = Network(x.mean(0), x.std(0) + 1e-3, weights)
        apart = np.arange(len(y)) % 5 == 4
        z, t = (x[~apart] - network.mean) / network.scale, y[~apart]
        first, second, step = [w * 0 for w in weights], [w * 0 for w in weights], 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(t)), max(1, len(t) // 256)):
                a, step = z[rows], step + 1
                h = np.tanh(a @ weights[0] + weights[1])
                d = (sigmoid((h @ weights[2] + weights[3])[:, 0]) - t[rows])[:, None] / len(rows)
                dh = d @ weights[2].T * (1 - h * h)
                for i, g in enumerate([a.T @ dh, dh.sum(0), h.T @ d, d.sum(0)]):
                    g = g + 1e-4 * weights[i]
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    weights[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if apart.any():
            raw, known = network.raw(x[apart]), y[apart]
            loss = lambda t: np.logaddexp(0, np.where(known == 1, -raw, raw) / t).mean()
            network.temperature = float(min(np.geomspace(0.5, 10, 40), key=loss))
        return network


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Vectors from all documents and a network from labelled ones; ``labels`` has ``doc_id`` and ``label`` (0 or 1)."""
    labels = labels.where("doc_id is not null and label is not null")
    every = max(1, labels.count() // SAMPLE)
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    # About SAMPLE rows of two numbers, so this side is small on any corpus.
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    vectors = context_vectors(docs)
    found = features(sample, vectors).toArrow()
    at = np.argsort(found.column("doc_id").to_numpy(), kind="stable")
    x = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float64).reshape(-1, SIZE + 1)
    return vectors, Network.fit(x[at], found.column("label").to_numpy().astype(float)[at])


def features(sample: DataFrame, vectors: np.ndarray) -> DataFrame:
    def make():
        tokens = Tokens()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [r.tobytes() for a, b in slices(texts, SLICE) for r in pooled(texts[a:b], tokens, vectors)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "features"])

        return step

    return map_batches(sample.select("doc_id", F.col("label").cast("int"), "text"), make, "doc_id bigint, label int, features binary")


def score(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``doc_id, score`` of every document: the probability of label 1."""
    vectors, network = model

    def make():
        tokens = Tokens()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            scores = [network.score(pooled(texts[a:b], tokens, vectors)) for a, b in slices(texts, SLICE)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

        return step

    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, score double")
