"""Languages, quality and personal data: held-out accuracy, strict patterns and odd rows."""

from __future__ import annotations

import random
import re
import time
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epicurve.llm import language, personal_data, quality
from tests.llm.rows import ODD, sentence, table

#: Letters of two made-up languages.
ALPHABETS = {"xa": "aeiklmnoprstu", "xb": "äöübdfghjvwyz"}


def made_text(lang: str, seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(ALPHABETS[lang], k=r.randint(2, 7))) for _ in range(words))


def test_languages_of_texts_not_learned_from(spark):
    langs = ["xa", "xb"] * 60
    texts = [made_text(lang, i) for i, lang in enumerate(langs)]
    strange = ["қғҳўң шщыэюя қғҳ ўңқ шщы эюя " * 10, "1234 !!", None, ""]
    docs = table(spark, [*texts, *strange], lang=[*langs, *[None] * 4])
    identifier = language.train(docs, F.col("doc_id") % 3 != 0)
    found = {r.doc_id: r for r in language.identify(docs, identifier).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, lang in enumerate(langs))
    assert not any(found[i].accepted for i in range(120, 124))
    assert [(found[i].lang_pred, found[i].score) for i in (121, 122, 123)] == [("und", 0.0)] * 3
    kept = language.accepted_documents(docs, identifier)
    assert kept.columns == docs.columns and kept.count() == 120
    nothing = language.train(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_junk_with_a_label_is_rejected_and_clean_texts_stay(spark):
    r, langs = random.Random(3), ["xa", "xb"] * 60
    words = {lang: made_text(lang, 1, 100).split() for lang in ALPHABETS}
    texts = [" ".join(r.choices(words[lang], k=100)) for lang in langs]
    # Made up: random signs and random letters that claim to be in one of the languages.
    junk = ["".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (50, 300, 5000)]
    junk += ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (100, 1000)]
    docs = table(spark, [*texts, *junk], lang=[*langs, *["xa"] * len(junk)])
    kept = language.accepted_documents(docs, language.train(docs, F.lit(True)))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(120))


def test_letters_seen_once_in_a_long_corpus_stay_in_the_model(spark):
    docs = table(spark, ["anna " * 500_000, "naïve œuvre"], lang=["xa"] * 2)
    halves = language.train(docs, F.lit(True)).halves
    assert {chr(g) for half in halves for model in half.values() for g in model.grams[0]} == set("anïveœur ")


def test_letters_and_signs_beyond_the_first_plane(spark):
    """Emoji are no letters; rare Chinese and old scripts are."""
    docs = table(spark, [sentence(i, 40) for i in range(40)]).withColumn("lang", F.lit("xx"))
    odd = table(spark, ["🤔🤔🤔", "𠀀𠀁", "𐌰𐌱𐌲", "1 + 2", "é"])
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, language.train(docs, F.lit(True))).collect()}
    assert got == {0: "und", 1: "xx", 2: "xx", 3: "und", 4: "xx"}


def test_quality_of_texts_not_learned_from(spark):
    good = [sentence(i, 50) for i in range(150)]
    bad = [" ".join(f"{w}$$$ ###" for w in sentence(i, 25).split()) for i in range(150, 300)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("label")).where("doc_id % 3 > 0 and doc_id < 300")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    held = [i for i in range(300) if i % 3 == 0]
    assert sum((scores[i] >= 0.5) == (i < 150) for i in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for s in scores.values())
    unlabelled = quality.score(docs, quality.train(docs, labels.limit(0)))
    assert {round(r.score, 6) for r in unlabelled.collect()} == {0.5}


def test_words_of_unlabelled_documents_have_context_vectors(spark):
    docs = table(spark, [sentence(i, 50) for i in range(40)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).where("doc_id < 10")
    vectors, _ = quality.train(docs, labels)
    slots, _ = quality.Tokens().slots([sentence(i, 50) for i in range(10, 40)])
    index = quality.index_vectors()[slots]
    index /= np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9)
    assert not np.isclose(vectors[slots], index).all(axis=1).any()


#: Made-up personal data and what the strict patterns must find in it.
CASES = {
    "x@y.zz a@b": [("email", 0, 6)],
    "a@b@c.com": [("email", 2, 9)],
    "1.2.3.4.5 300.1.1.1": [("ip", 0, 7)],
    "4111 1111 1111 1111": [("card", 0, 19)],
    "4111 1111 1111 1112": [],
    "+1 (555) 010-9999.": [("phone", 0, 17)],
    "+12 3": [],
}


def test_strict_patterns():
    for text, spans in CASES.items():
        assert personal_data.certain_spans(text) == spans, text


def _plain_spans(text):
    """The strict patterns as they are commonly written, which take too long on long runs."""
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    found = [("email", *m.span()) for m in re.finditer(email, text)]
    return found + [("ip", *m.span()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_strict_patterns_on_random_texts():
    r = random.Random(3)
    for _ in range(20000):
        text = "".join(r.choices("a1@..-_ 2+", k=r.randint(1, 40)))
        assert [s for s in personal_data.certain_spans(text) if s[0] in ("email", "ip")] == _plain_spans(text), text


@pytest.mark.parametrize(
    "text",
    ["7" * 1_000_000, "0" * 5000 + "1.2.3.4", "1." * 500_000, "a" * 1_000_000 + "@b", "a@" * 500_000, "+1(" * 300_000, "a@b.cc " * 100_000],
    ids=["digits", "zeros", "dots", "name", "ats", "phones", "addresses"],
)
def test_long_runs_take_no_time(text):
    judge = personal_data.Judge(None, {})
    judge.trees = SimpleNamespace(probability=lambda rows: np.zeros(len(rows)))
    judge.least = dict.fromkeys(personal_data.KINDS, 0.5)
    start = time.process_time()
    found = judge.spans(text, personal_data.certain_spans(text))
    assert time.process_time() - start < 2
    assert len(found) == {"0": 1, "1": 125_000}.get(text[0], 100_000 if text.endswith(" ") else 0)


def test_disguised_addresses(spark):
    # Made-up addresses and sentences that only look like some.
    texts = ["write to maria.lund at example dot org today", "maria[at]example.org", "maria (at) mail (dot) example (dot) com", *[sentence(i, 80) for i in range(60)]]
    plain = ["we met at noon. then we left", "look at page 4.2 there", "at dot at dot"]
    docs = table(spark, [*texts, *plain])
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find(docs, personal_data.train(docs)).collect()}
    assert found[0] == [("email", 9, 38)] and found[1] == [("email", 0, 20)] and found[2] == [("email", 0, 39)]
    assert not any(spans for i, spans in found.items() if i > 2)


def test_redaction_adds_secrets_and_leaves_prose(spark):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up
    texts = [*CASES, f'and token = "{secret}" then', *[sentence(i, 80) for i in range(60)], *ODD]
    docs = table(spark, texts)
    judge = personal_data.train(docs)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, judge).collect()}
    assert clean[0] == "<email> a@b" and clean[3] == "<card>" and clean[7] == 'and token = "<secret>" then'
    assert all(clean[i] == texts[i] for i in range(8, len(texts)) if texts[i] != "x" * 5000)
    spans = {r.doc_id: r for r in personal_data.find(docs, judge).collect()}
    assert [tuple(s) for s in spans[7].spans] == [("secret", 13, 53)] and spans[7].base == []


def test_long_secrets_are_found_whole_and_long_rulers_stay(spark):
    r, letters = random.Random(9), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = ["".join(r.choices(letters, k=k)) for k in (150, 201, 400, 900)]  # made up
    texts = [*[f'and token = "{s}" then' for s in secrets], "above " + "-" * 300 + " below", *[sentence(i, 80) for i in range(60)]]
    docs = table(spark, texts)
    clean = {row.doc_id: row.text for row in personal_data.redact(docs, personal_data.train(docs)).collect()}
    assert [clean[i] for i in range(4)] == ['and token = "<secret>" then'] * 4
    assert all(clean[i] == texts[i] for i in range(4, len(texts)))


def test_pipeline_takes_odd_rows_and_an_empty_table(spark):
    texts = [*ODD, *[sentence(i) for i in range(40)]]
    docs = table(spark, texts, lang=["xa"] * len(texts), source=["s"] * len(texts)).select("doc_id", "text", "lang", "source", "n_chars")
    for start in (docs, docs.limit(0)):
        step = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            step = stage(spark, step, "").cache()
            assert step.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, step, "")
        assert packed.select("doc_id").distinct().count() == step.count()
