"""The filter audit against a plain simulation of every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from epicurve.llm import filter_audit, queries


def _fails(docs):
    """The filters that each document fails, by the rules written out."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            failed.add("C")
        if re.search(r"[#$%&*|]", text):
            failed.add("D")
        if any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _ in docs):
            failed.add("E")
        out.append(failed)
    return out


def _simulated(docs, labels):
    fails = _fails(docs)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    rows, total = {}, {}
    for part in {p or "" for *_, p in docs}:
        own = [(d[0], f) for d, f in zip(docs, fails) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                failing = sum(name in f for _, f in own)
                alone = sum(f == {name} for _, f in own)
                lost = [sum(i in marked for i, _ in removed) for marked in (good, toxic)]
                rows[part, order, step] = [len(left), len(removed), failing - len(removed), alone, *lost]
                total[part, name] = total.get((part, name), 0) + len(removed)
    return {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def _same(got, docs, labels):
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert got == _simulated(docs, labels)


LONG = " ".join(f"word{i}" for i in range(250))

# Made-up documents: each filter alone and with others, copies, missing values, other blanks.
DOCS = [
    (1, LONG, "x"), (2, LONG, "y"), (3, LONG, "y"), (4, LONG + " 5%", "x"), (5, "a b " * 200, "x"), (6, "SHORT", None),
    (7, None, "x"), (8, "", "x"), (9, "a b " * 300, "y"), (10, LONG.upper(), "y"), (11, LONG.upper(), "y"),
    (None, LONG, "x"), (None, LONG, "x"), (12, "\x1f \x0b|\t" * 90, None), (12, "\x1f \x0b|\t" * 90, None), (13, "Ä" * 99 + "BC", "x"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (3, 1, None), (6, None, 1), (10, 1, 1), (99, 1, 1), (None, 1, 1)]


def test_every_order_of_odd_documents(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, source string")
    docs = docs.selectExpr("*", "'x' AS part", "1 AS hash", "2 AS keys", "3 AS `a.b`")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    _same(filter_audit.audit(docs, labels), DOCS, LABELS)


def test_one_text_holds_most_rows(spark):
    docs = [(i, LONG if i % 3 else f"{i}", "x") for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(7)
    _same(filter_audit.audit(frame, spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")), docs, LABELS)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_stored_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    _same(queries.filter_orders(spark, folder), docs, labels)
