"""Language identification with character n-gram models.

For each language an interpolated Kneser-Ney model of order 4 is learned from
labelled documents.  Its probabilities lie in arrays sorted by n-gram, so
looking up a whole batch is one binary search per order.  A text gets the language
with the lowest cross-entropy per character.  A text that even its best language finds
far stranger than most labelled documents is rejected.

The labelled texts are dealt into two halves, and each teaches a model of its own.  Both together
choose the language.  Whether a text is strange is judged by the model that did not learn from it, so
junk that carries a language's label does not vouch for itself.

Case, digits and signs do not matter: everything but letters counts as one blank.

Every n-gram counts, however rare: the lower orders are derived from the highest, so leaving
out rare ones there would take whole letters from a model.  Models grow with the number of different
n-grams, far more slowly than the corpus.

Defined results: a text that is null or has no letter is ``und`` with score 0 and is not
accepted.  Without any labelled document every text is ``und``.  Repeated rows get the same answer.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import give_back_memory, map_batches, once, slices, worker_cache

ORDER = 4
DISCOUNT = 0.75
#: N-grams counted together, and different ones held by a task.
COUNTED = 2_000_000
UNKNOWN = "und"
#: The share of a character that no model has seen.
UNSEEN = 1e-5
#: A text is rejected if its excess is this many times that of the third quartile of labelled
#: documents, and if it also takes this many times the usual bits per character.  Short clean texts
#: around a key or token come close to it, and stay.
MARGIN, STRANGE = 22.0, 2.0


class Letters:
    """Turns texts into runs of n-grams, four 16-bit letters to a number.

    Letters beyond the first 65,536 characters take the places of those that are no letters.
    """

    def __init__(self):
        letter = np.array([chr(c).isalpha() for c in range(0x40000)])  # there are none further on
        near, far = np.flatnonzero(letter[: 1 << 16]), np.flatnonzero(letter[1 << 16 :]) + (1 << 16)
        free = np.setdiff1d(np.arange(1 << 16), [*near, 32])
        self.place = np.full(0x110000, 32, np.uint16)
        self.place[near] = near
        self.place[far] = free[far % len(free)]

    def grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams that end at each character of each text, and where each text begins."""
        pad = " " * (ORDER - 1)
        joined = "".join([f"{pad}{t.lower()} " for t in texts]).encode("utf-32-le", "surrogatepass")
        letters = self.place[np.frombuffer(joined, np.uint32)].astype(np.uint64)
        sizes = np.array([len(t.lower()) + ORDER for t in texts])
        starts = np.append(0, np.cumsum(sizes))
        blank = letters == 32
        keep = ~blank
        keep[1:] |= ~blank[:-1]  # the first blank after a letter
        for i in range(ORDER - 1):
            keep[starts[:-1] + i] = True  # the context of the first letter
        letters = letters[keep]
        starts = np.append(0, np.cumsum(keep))[starts]
        grams = letters.copy()
        for i in range(1, ORDER):
            grams[i:] |= letters[:-i] << np.uint64(16 * i)
        own = np.ones(len(grams), bool)
        for i in range(ORDER - 1):
            own[starts[:-1] + i] = False  # the padding itself is not scored
        return grams[own], starts - np.arange(len(starts)) * (ORDER - 1)


@dataclass
class Model:
    """One language: per order the n-grams with their discounted shares, and the contexts with
    the weight they leave to the next lower order."""

    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    @staticmethod
    def learn(grams: np.ndarray, counts: np.ndarray) -> Model:
        levels = []
        for order in range(ORDER, 0, -1):
            at = np.argsort(grams)
            grams, counts = grams[at], counts[at].astype(float)
            contexts, of, kinds = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(of, counts)
            shares, weights = (counts - DISCOUNT) / total[of], DISCOUNT * kinds / total
            levels.append((grams, shares.astype(np.float32), contexts, weights.astype(np.float32)))
            # A lower order counts in how many contexts an n-gram continues, not how often it occurs.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        return Model(*[list(x) for x in zip(*levels[::-1], strict=True)])

    def entropy(self, grams: np.ndarray) -> np.ndarray:
        """-log2 of the probability of the last character of each n-gram after the others."""
        p = np.full(len(grams), UNSEEN)
        for i in range(ORDER):
            gram = grams & np.uint64((1 << 16 * (i + 1)) - 1)
            p = find(self.grams[i], self.shares[i], gram, 0.0) + find(self.contexts[i], self.weights[i], gram >> np.uint64(16), 1.0) * p
        return -np.log2(p)


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


@dataclass
class Identifier:
    """Models by language, from each half of the labelled texts.

    ``usual`` and ``limit`` hold each language's median entropy and the largest accepted excess
    over it, times the root of the text's length."""

    halves: list[dict[str, Model]]
    usual: dict[str, float]
    limit: dict[str, float]


def half_of(text: str) -> int:
    """The half that a text belongs to, the same for all its copies."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) & 1


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language and half: ``lang, half, gram, times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache().clear()
        letters, waiting, held, n = Letters(), {}, {}, 0

        def count_waiting() -> None:
            for key, found in waiting.items():
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                if key in held:
                    before, more = held[key]
                    grams, of = np.unique(np.concatenate([before, grams]), return_inverse=True)
                    times = np.bincount(of, np.concatenate([more, times])).astype(np.int64)
                held[key] = grams, times
            waiting.clear()

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, half), (grams, times) in held.items():
                names, halves = pa.array([lang] * len(grams), pa.string()), pa.array([half] * len(grams), pa.int32())
                arrays = [names, halves, pa.array(grams.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "half", "gram", "times"])

        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for a, b in slices(texts):
                grams, starts = letters.grams(texts[a:b])
                for lang, text, i, j in zip(langs[a:b], texts[a:b], starts[:-1], starts[1:], strict=True):
                    waiting.setdefault((lang, half_of(text)), []).append(grams[i:j])
                n += len(grams)
                if n >= COUNTED:
                    count_waiting()
                    n = 0
                    if sum(len(grams) for grams, _ in held.values()) >= COUNTED:
                        yield from counted()
                        held.clear()
        count_waiting()
        yield from counted()
        held.clear()
        give_back_memory()

    found = labelled.select("lang", "text").mapInArrow(count, "lang string, half int, gram bigint, times bigint")
    return found.groupBy("lang", "half", "gram").agg(F.sum("times").alias("times"))


def train(docs: DataFrame, usable: Column) -> Identifier:
    """Learn from the documents that are ``usable`` and have a text and a ``lang``."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = gram_counts(labelled).toArrow().to_pandas()
    halves = [models_of(rows[rows["half"] == half]) for half in (0, 1)]
    found = identify(labelled, Identifier(halves, {}, {})).where("letters > 0")
    known = once(found.select("lang_pred", "entropy", "letters"))
    usual = known.groupBy("lang_pred").agg(F.percentile_approx("entropy", 0.5).alias("usual"))
    excess = (F.col("entropy") - F.col("usual")) * F.sqrt("letters")
    quartile = F.percentile_approx(excess, 0.75).alias("quartile")
    limits = known.join(F.broadcast(usual), "lang_pred").groupBy("lang_pred", "usual").agg(quartile).collect()
    return Identifier(halves, {r.lang_pred: r.usual for r in limits}, {r.lang_pred: MARGIN * r.quartile for r in limits})


def models_of(rows: pd.DataFrame) -> dict[str, Model]:
    """A model for each language in rows of ``lang, gram, times``."""
    models = {}
    for lang, own in rows.groupby("lang"):
        times = own.groupby("gram")["times"].sum()
        models[lang] = Model.learn(times.index.to_numpy().view(np.uint64), times.to_numpy())
    return models


def accepted_documents(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the known languages.

    Only texts travel to Python, and only the decisions back.
    """

    @F.arrow_udf("boolean")
    def accepted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        answer = answers(identifier)
        for texts in batches:
            rows = pa.RecordBatch.from_arrays([texts, texts], ["doc_id", "text"])
            yield answer(rows).column("accepted")
        del answer
        give_back_memory()

    return docs.where(accepted("text"))


def identify(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """The language of every text.

    Returns ``doc_id, lang_pred, score`` (0 to 1: how far the best language leads, as if ten
    characters had been read), ``entropy`` (bits per character, by a model of that language that did
    not learn from the text), ``letters`` (characters scored) and ``accepted``.
    """
    schema = "doc_id bigint, lang_pred string, score double, entropy double, letters bigint, accepted boolean"
    return map_batches(docs.select("doc_id", "text"), lambda: answers(identifier), schema)


def answers(identifier: Identifier) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """What ``identify`` does to a batch of documents."""
    worker_cache().clear()  # the models need the room
    names = sorted({name for half in identifier.halves for name in half})
    letters = Letters()
    # For each language the models that judge texts of the first and of the second half: those of the
    # other half, unless only one half has the language.
    first, second = identifier.halves
    judges = [judge for name in names for judge in (second.get(name) or first[name], first.get(name) or second[name])]

    def some(texts: list[str]) -> tuple:
        grams, starts = letters.grams(texts)
        sizes = np.diff(starts)
        kinds, of = np.unique(grams, return_inverse=True)

        def means(values: np.ndarray) -> np.ndarray:
            running = np.append(0.0, np.cumsum(values))
            return (running[starts[1:]] - running[starts[:-1]]) / np.maximum(sizes, 1)

        entropies = np.stack([model.entropy(kinds) for model in judges])
        each = np.stack([means(own[of]) for own in entropies])
        bits = (each[::2] + each[1::2]) / 2
        best = bits.argmin(0)
        score = 1 / np.exp2(10 * (bits.min(0) - bits)).sum(0)
        judged = each[2 * best + np.array([half_of(t) for t in texts]), np.arange(len(texts))]
        return sizes, [names[i] for i in best], judged, score

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows: list[tuple] = []
        for a, b in slices(texts):
            if not names:
                rows += [(UNKNOWN, 0.0, None, 0, False)] * (b - a)
                continue
            for n, name, bits, score in zip(*some(texts[a:b]), strict=True):
                if not n:
                    rows.append((UNKNOWN, 0.0, None, 0, False))
                    continue
                usual = identifier.usual.get(name, bits)
                known = (bits - usual) * n**0.5 <= identifier.limit.get(name, np.inf)
                rows.append((name, score, bits, n, bool(known or bits <= STRANGE * usual)))
        kinds = [pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.bool_()]
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "lang_pred", "score", "entropy", "letters", "accepted"])

    return step
