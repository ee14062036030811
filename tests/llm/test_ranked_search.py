"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from epicurve.llm import queries, ranked_search


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranked(docs, items, best):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = set()
    for item, terms in wanted.items():
        scores = []
        for doc_id, c in counts:
            norm = 100 - 90 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm))
                for t in terms if t in c
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return out


def _found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Made-up texts: equal scores, very frequent terms, other scripts, signs between words, missing values.
DOCS = [
    (1, "red fox"), (2, "red fox"), (3, "Red-FOX, fox! fox"), (4, "blue " * 300 + "fox"), (5, None), (6, "..."), (7, "ÄPFEL äpfel 北京"),
    (8, "the " * 40 + "red"), (None, "red fox fox"), (9, "x1_x2 the"), (10, "the end"), (11, "the blue"), (12, "the"), (13, "the"), (14, "the fox"), (14, "the fox"),
]
ITEMS = [(1, "fox red"), (1, "blue"), (2, "ÄPFEL 北京"), (3, None), (4, "?!"), (5, "unknown"), (6, "The the THE"), (None, "x2 end"), (7, "fox fox")]


@pytest.mark.parametrize("best", [1, 3, 10])
def test_odd_texts(spark, best):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").selectExpr("*", "1 AS item", "2 AS score", "3 AS `a.b`", "4 AS items").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string").selectExpr("*", "1 AS item", "2 AS doc_id")
    assert _found(ranked_search.Index(docs).search(items, best)) == _ranked(DOCS, ITEMS, best)


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 2)
    docs, items = spark.createDataFrame(DOCS, "doc_id bigint, text string"), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert _found(ranked_search.Index(docs).search(items, 3)) == _ranked(DOCS, ITEMS, 3)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(rows, f"{name} bigint, text string") for rows, name in ((DOCS, "doc_id"), (ITEMS, "item_id")))
    assert ranked_search.Index(docs.where("false")).search(items).isEmpty()
    assert ranked_search.Index(docs).search(items.where("false")).isEmpty()


def test_stored_documents(spark, medium_dir):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{medium_dir}/{name}.parquet").select(key, "text").collect()]
    assert _found(queries.best_documents(spark, medium_dir)) == _ranked(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
