"""Small document tables for the tests, odd rows included.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n int, key string, label string, token string"


def sentence(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(words))


def table(spark, texts, lang=None, source=None, ids=None):
    """One row per text, with further columns whose names the operators use themselves."""
    rows = []
    for i, text in enumerate(texts):
        key = ids[i] if ids else i
        own = [x[i] if x else None for x in (lang, source)]
        rows.append((key, text, *own, len(text or ""), 1, "k", "l", "t"))
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "a b c", "A  b\tC\n", "é ü ñ 日本語 テスト", "x" * 5000, sentence(1, 4000), "a b c", "a b c"]
