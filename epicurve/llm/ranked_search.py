"""Ranked lexical search: the best documents for each item of a query set, exactly.

The index keeps a sketch of each document: every term falls into one of a fixed number of slots by
its hash, and a slot holds the greatest number of occurrences of its terms.  A document's score for a term
only grows with the term's occurrences, so the slots of an item's terms give an upper
bound of its score without the text.  A search then

1. bounds all documents for all items at once, from the sketches alone,
2. scores the few documents with the highest bounds of each item exactly, from their texts; the
   lowest of the best scores found is the item's threshold,
3. scores every other document whose bound reaches the threshold.  No other can be among the best.

The slots only decide how many texts are read again, never the result.

Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  They are compared by
64-bit hashes.  The weight of a term falls with the number of documents that hold it; a document's
score grows with the term's share in it and levels off.

Defined results: texts that are missing or without terms match nothing and do not count as documents,
nor does an item without terms match anything.  Documents without an id count, but are not
listed.  Repeated rows are documents of their own.  Items that repeat an id are searched with the
terms of all its texts.  Fewer matches than asked for give fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicurve.llm.common import map_batches, once, slices
from epicurve.llm.shingles import Powers, word_hashes

#: Slots of a sketch, one byte each.  Counts beyond a byte are taken for endless.
SLOTS = 2048
ENDLESS = 255
#: How much a document's length counts against it, in percent.
LENGTH = 90
#: Items searched in one pass over the index, which bounds what travels with the tasks.
ITEMS = 500
#: Sketches unfolded at once.
UNFOLDED = 512
#: Term counts are handed on in parts of at most this many terms.
COUNTED = 4_000_000

#: What a slot can hold.
COUNTS = np.arange(256)
COUNTS[ENDLESS] = 1 << 30

BETWEEN = np.ones(256, bool)
for first, last in ("09", "AZ", "az"):
    BETWEEN[ord(first) : ord(last) + 1] = False
BETWEEN[128:] = False


def term_counts(texts: list[str | None], powers: Powers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text, as sorted hashes, and how often each occurs."""
    whole = [t or "" for t in texts]
    for a, b in slices(whole):
        terms, starts = word_hashes(whole[a:b], powers, BETWEEN)
        for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield np.unique(terms[i:j], return_counts=True)


def sketch(terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The greatest count of each slot."""
    slots = np.zeros(SLOTS, np.uint8)
    rising = np.argsort(times, kind="stable")
    slots[(terms[rising] % np.uint64(SLOTS)).astype(np.int64)] = np.minimum(times[rising], ENDLESS)
    return slots


class Index:
    """Sketches of documents, and in how many documents each term occurs."""

    def __init__(self, docs: DataFrame):
        """Read all texts once.  ``docs`` has ``doc_id`` and ``text``."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            powers, waiting, size = Powers(), [], 0
            names = ["doc_id", "length", "sketch", "term", "documents"]

            def held() -> pa.RecordBatch:
                terms, documents = np.unique(np.concatenate(waiting), return_counts=True)
                none = [pa.nulls(len(terms), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
                return pa.RecordBatch.from_arrays([*none, pa.array(terms.view(np.int64)), pa.array(documents)], names)

            for batch in batches:
                lengths, sketches = [], []
                for terms, times in term_counts(batch.column("text").to_pylist(), powers):
                    lengths.append(int(times.sum()))
                    sketches.append(sketch(terms, times).tobytes())
                    waiting.append(terms)
                    size += len(terms)
                    if size >= COUNTED:
                        yield held()
                        waiting, size = [], 0
                none = [pa.nulls(batch.num_rows, pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(sketches), *none], names)
            if waiting:
                yield held()

        schema = "doc_id bigint, length bigint, sketch binary, term bigint, documents bigint"
        self.texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        rows = once(self.texts.mapInArrow(read, schema))
        self.sketches = rows.where("length > 0").select("doc_id", "length", "sketch")
        self.terms = rows.where("term is not null").groupBy("term").agg(F.sum("documents").alias("documents"))
        self.count, self.length = self.sketches.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()

    def search(self, items: DataFrame, best: int = 10) -> DataFrame:
        """The ``best`` documents of each item (``item_id, text``) by score, equal ones by id:
        ``item_id, rank, doc_id, score``."""
        blocks = -(-items.select("item_id").distinct().count() // ITEMS) or 1
        found = None
        for block in range(blocks):
            some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
            ranked = self._search(some, best)
            found = ranked if found is None else found.union(ranked)
        return found

    def _search(self, items: DataFrame, best: int) -> DataFrame:
        terms: dict[object, list[np.ndarray]] = {}
        for item_id, text in items.select("item_id", "text").collect():  # about ITEMS ids at most
            terms.setdefault(item_id, []).extend(found for found, _ in term_counts([text], Powers()))
        queries = self._weighed([np.unique(np.concatenate(own)) for own in terms.values()])

        lowest = np.ones(len(terms), np.int64)
        likely = _first(self._bounds(queries, lowest, 2 * best), "bound", 2 * best)
        scored = _first(self._scores(queries, once(likely)), "score", best)
        for item, n, score in scored.groupBy("item").agg(F.count("*"), F.min("score")).collect():  # a row per item
            if n == best:
                lowest[item] = score
        ranked = _first(self._scores(queries, once(self._bounds(queries, lowest))), "score", best)
        schema = f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}"
        names = items.sparkSession.createDataFrame(list(enumerate(terms)), schema)
        return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    def _weighed(self, items: list[np.ndarray]) -> Queries:
        """The items with the weights of their terms in this index."""
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        spark = self.terms.sparkSession
        asked = spark.createDataFrame(pd.DataFrame({"term": every.view(np.int64)}), "term bigint")
        held = dict(self.terms.join(F.broadcast(asked), "term").collect())  # the items' own terms at most
        documents = np.array([held.get(term, 0) for term in every.view(np.int64).tolist()], np.float64)
        weights = np.floor(1000 * np.log((2 * self.count + 2) / (2 * documents + 1))).astype(np.int64)
        return Queries(items, every, weights)

    def _bounds(self, queries: Queries, lowest: np.ndarray, most: int = 0) -> DataFrame:
        """``item, doc_id, bound`` of the documents whose bound reaches the item's lowest score; with
        ``most`` only about as many of the highest per batch."""
        norms = (self.count, self.length)

        def make():
            def step(batch: pa.RecordBatch) -> pa.RecordBatch:
                slots = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
                length = batch.column("length").to_numpy()
                bounds = np.empty((len(queries.slots), len(slots)), np.int64)
                for a in range(0, len(slots), UNFOLDED):
                    rows = slice(a, a + UNFOLDED)
                    levels = impacts(COUNTS[None, :], length[rows, None], *norms)
                    unfolded = np.take_along_axis(levels, slots[rows].astype(np.int64), 1)
                    for item, (own, weights) in enumerate(queries.slots):
                        bounds[item, rows] = unfolded[:, own] @ weights
                least = lowest
                if 0 < most < len(slots):
                    least = np.maximum(lowest, np.partition(bounds, -most, 1)[:, -most])
                items, docs = np.nonzero(bounds >= least[:, None])
                found = [pa.array(items), batch.column("doc_id").take(pa.array(docs)), pa.array(bounds[items, docs])]
                return pa.RecordBatch.from_arrays(found, ["item", "doc_id", "bound"])

            return step

        return map_batches(self.sketches.where("doc_id is not null"), make, "item bigint, doc_id bigint, bound bigint")

    def _scores(self, queries: Queries, pairs: DataFrame) -> DataFrame:
        """The exact scores above 0 of pairs of ``item`` and ``doc_id``, from the texts."""
        norms = (self.count, self.length)

        def make():
            powers = Powers()

            def step(batch: pa.RecordBatch) -> pa.RecordBatch:
                items, docs, scores = ([np.zeros(0, np.int64)] for _ in range(3))
                wanted = batch.column("wanted").to_pylist()
                for row, (terms, times) in enumerate(term_counts(batch.column("text").to_pylist(), powers)):
                    own = np.array(wanted[row])
                    score = queries.scores(terms, impacts(times, times.sum(), *norms))[own]
                    items.append(own[score > 0])
                    docs.append(np.full(len(items[-1]), row))
                    scores.append(score[score > 0])
                found = [np.concatenate(x) for x in (items, docs, scores)]
                docs = batch.column("doc_id").take(pa.array(found[1]))
                return pa.RecordBatch.from_arrays([pa.array(found[0]), docs, pa.array(found[2])], ["item", "doc_id", "score"])

            return step

        wanted = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("wanted"))
        return map_batches(self.texts.join(wanted, "doc_id"), make, "item bigint, doc_id bigint, score bigint")


def impacts(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term with weight 1 adds to the score of a document of this length, in a corpus with
    so many documents and terms."""
    norm = 100 - LENGTH + LENGTH * length * documents // max(terms, 1)
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class Queries:
    """Items as sets of terms, with the weight of each term."""

    def __init__(self, items: list[np.ndarray], terms: np.ndarray, weights: np.ndarray):
        self.terms, self.weights = terms, weights
        places = [np.searchsorted(terms, own) for own in items]
        self.slots = [((terms[own] % np.uint64(SLOTS)).astype(np.int64), weights[own]) for own in places]
        # Term i occurs in items[starts[i]:starts[i + 1]].
        term = np.concatenate([np.zeros(0, np.int64), *places])
        by_term = np.argsort(term, kind="stable")
        self.items = np.repeat(np.arange(len(places)), [len(own) for own in places])[by_term]
        self.starts = np.searchsorted(term[by_term], np.arange(len(terms) + 1))

    def scores(self, terms: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The score of every item for a document with these terms and their impacts."""
        total = np.zeros(len(self.slots), np.int64)
        _, known, own = np.intersect1d(self.terms, terms, assume_unique=True, return_indices=True)
        for term, value in zip(known.tolist(), (self.weights[known] * impact[own]).tolist(), strict=True):
            total[self.items[self.starts[term] : self.starts[term + 1]]] += value
        return total


def _first(rows: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` rows of each item with the highest ``by``, and their ``rank``.  Spark drops all others
    before it brings an item's rows together."""
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
