"""Exact duplicates, shingle links, boilerplate lines and fingerprints against brute force."""

from __future__ import annotations

import random
import re
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from epicurve.llm import line_dedup, set_join, syncmers
from epicurve.llm.exact_dedup import DigestIndex
from tests.llm.rows import ODD, sentence, table


def test_index_keeps_the_first_delivery_and_appends_new_texts(spark):
    path, name = tempfile.mkdtemp(prefix="digests-"), f"digests_{uuid.uuid4().hex}"
    index = DigestIndex.open(spark, path, name, buckets=4)
    first, second = table(spark, ["a", "a", None, ""], ids=[5, 9, 2, 1]), table(spark, ["a", "b"], ids=[20, 21])
    for batch in (first, second, second, first.limit(0)):
        index.add(batch)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in index.members(first.union(second)).collect()} == {
        5: (9, 3), 9: (9, 3), 20: (9, 3), 2: (2, 2), 1: (2, 2), 21: (21, 1)
    }
    # Reopening with another number of buckets finds the same rows.
    again = DigestIndex.open(spark, path, f"{name}_again", buckets=7)
    assert again.buckets == 4 and again.rows().count() == 3


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "edited"
    return " ".join(words)


def expected_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    base, other = sentence(100, 120), sentence(200, 80)
    # A chain of edits whose ends are no longer alike, and copies with one edit each.
    chain = [other]
    for at in (10, 30, 50, 70):
        chain.append(edited(chain[-1], at))
    shared = "a line that many texts have in common and that says nothing"
    texts = [*ODD, *[edited(base, at) for at in range(0, 120, 3)], *chain, *[f"{shared} {sentence(i, 30)}" for i in range(300, 340)]]
    found = set_join.similar_groups(table(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(texts, size, percent)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_links_among_many_edits_of_one_text(spark, size, percent):
    """Most of these texts are just too far from each other; some share edits or are cut short."""
    r, words, texts = random.Random(size), sentence(11, 100).split(" "), []
    for i in range(80):
        new = list(r.choice(texts).split(" ")) if i % 4 == 3 else list(words)
        for _ in range(r.randint(1, 5)):
            new[r.randrange(len(new))] = r.choice(["same", f"own{i}"])
        texts.append(" ".join(new[: r.choice([100, 100, 94, 88])]))
    found = set_join.similar_groups(table(spark, texts), size, percent).collect()
    expected = expected_groups(texts, size, percent)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
    assert 10 < len({label for _, label in expected.values()}) < 75


def test_main_label_does_not_depend_on_the_order_of_rows(spark):
    """Otherwise the two sides of the pair join can disagree where executors deliver rows in another order."""
    rows = [(token, label) for token in range(50) for label in (2 * token, 2 * token + 1)]
    orders = [spark.createDataFrame(x, "token bigint, label bigint").coalesce(1) for x in (rows, rows[::-1])]
    found = [{r.token: (r.main, r.labels) for r in set_join.main_labels(o).collect()} for o in orders]
    assert found[0] == found[1] == {token: (2 * token + 1, 2) for token in range(50)}


def test_one_document_of_each_group_stays(spark):
    text = sentence(7, 100)
    docs = table(spark, [text, edited(text, 50), text, None, None, "alone"], ids=[4, 2, 4, 8, None, 9])
    kept = set_join.first_of_each_group(docs, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "8", "9", "None"]
    assert set_join.first_of_each_group(docs.limit(0), 5, 80).count() == 0


def test_lines_on_many_sites_go_and_copied_documents_stay(spark):
    own = [f"{sentence(i, 20)}\nAll rights reserved.\n{sentence(i + 50, 20)}" for i in range(12)]
    copy = "one short page\nthat every site copies"
    texts = [*own, *[copy] * 12, None, "", "All rights reserved."]
    sites = [*[f"s{i}" for i in range(12)] * 2, None, "s1", "s2"]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(table(spark, texts, source=sites), min_sites=10).collect()}
    for i, text in enumerate(texts):
        wanted = text.replace("All rights reserved.\n", "") if i < 12 else text
        assert (found[i].text, found[i].removed_lines) == (wanted, int(i < 12))


def test_short_pages_lose_their_long_menus(spark):
    menu = "\n".join(f"{sentence(i, 12)}" for i in range(8))
    texts = [*[f"{menu}\n\nOwn text {i}." for i in range(12)], f"{menu}\n \n"]
    docs = table(spark, texts, source=[f"s{i}" for i in range(13)])
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(docs, min_sites=10).collect()}
    assert found == {**{i: (f"\nOwn text {i}.", 8) for i in range(12)}, 12: (texts[12], 0)}


def test_line_counts_near_the_threshold_are_exact(spark):
    rows = [(line, f"s{i}") for line in range(1, 40) for i in range(line)] * 2
    lines = spark.createDataFrame(rows, "line bigint, site string")
    assert sorted(r.line for r in line_dedup.boilerplate_lines(lines, 20).collect()) == list(range(20, 40))


def test_anchors_follow_their_passage(spark):
    passage = sentence(5, 200)
    docs = table(spark, [passage, f"{sentence(6, 90)} {passage}", sentence(8, 200), None, "", passage, "short"])
    rows = syncmers.with_anchors(docs).orderBy("doc_id").collect()
    inside = {(a["hash"], a["at"] + 90) for a in rows[0].word_anchors}
    assert len(inside) > 50 and inside <= {(a["hash"], a["at"]) for a in rows[1].word_anchors}
    prints = [r.s for r in syncmers.with_sketch(docs, "s").orderBy("doc_id").collect()]
    assert prints[0] == prints[5] and prints[3] == prints[4] == [] and prints[6]
    pairs = spark.createDataFrame([(prints[0], prints[0]), (prints[0], prints[2]), ([], []), ([], prints[0])], "a array<bigint>, b array<bigint>")
    assert [r.n for r in pairs.select(syncmers.likeness("a", "b").alias("n")).collect()] == [1.0, 0.0, 1.0, 0.0]


def test_short_passage_is_found_in_long_texts(spark):
    passage, short = sentence(20, 50), sentence(21, 30)
    texts = [f"{sentence(22, 1500)} {passage} {sentence(23, 900)}", f"{sentence(24, 700)} {passage} {sentence(25, 2000)}", f"so {short}", short, None]
    docs = syncmers.with_anchors(table(spark, texts)).select("doc_id", syncmers.all_anchors().alias("anchors"))
    found = syncmers.shared_passages(docs, docs.union(docs)).where("left_id < right_id").collect()
    words = {(r.left_id, r.right_id): r for r in found if r.unit == "word"}
    assert set(words) == {(0, 1), (2, 3)} and {(r.left_id, r.right_id) for r in found if r.unit == "character"} == {(2, 3)}
    assert all(r.left_at - r.right_at == 3 for r in found if r.unit == "character")
    long = words[0, 1]
    assert long.left_at - long.right_at == 800 and 1500 <= long.left_at < 1510 and 40 <= long.length <= 50


def test_near_copies_are_alike_at_every_length(spark):
    words = sentence(12, 80).split()
    lengths = [20, 21, 62, 63, 64, 65, 79, 80]
    docs = table(spark, [" ".join(words[:n]) for n in lengths])
    prints = [r.s for r in syncmers.with_sketch(docs, "s").orderBy("doc_id").collect()]
    pairs = spark.createDataFrame(list(zip(prints, prints[1:], strict=False)), "a array<bigint>, b array<bigint>")
    found = [r.n for r in pairs.select(syncmers.likeness("a", "b").alias("n")).collect()]
    assert all(found[i] > 0.85 for i in (0, 2, 3, 4, 6)) and found[1] < 0.5


def test_long_texts_without_blanks_stay_alike(spark):
    """A changed character only moves the anchors around it, however many sentences a text has."""
    r = random.Random(6)
    text = "\n".join("".join(chr(0x4E00 + r.randrange(3000)) for _ in range(40)) for _ in range(100))
    edits = list(text)
    for i in range(20, len(edits), 200):
        edits[i] = "一"
    docs = syncmers.with_sketch(table(spark, [text, "".join(edits), text[::-1]]), "sketch").select("doc_id", "sketch")
    pairs = docs.alias("a").join(docs.select("doc_id", F.col("sketch").alias("other")).alias("b"), F.expr("a.doc_id = 0 and b.doc_id > 0"))
    near = {r[0]: r[1] for r in pairs.select("b.doc_id", syncmers.likeness("sketch", "other")).collect()}
    assert near[1] > 0.8 and near[2] < 0.1


def test_next_document_wraps_around(spark):
    docs = table(spark, [f"t{i}" for i in range(50)], ids=[i * i for i in range(50)]).select("doc_id", "text")
    found = syncmers.with_next(docs, "s").select("text", F.col("next.text").alias("after")).collect()
    assert {r.text: r.after for r in found} == {f"t{i}": f"t{(i + 1) % 50}" for i in range(50)}


@pytest.mark.parametrize("operator", [line_dedup.remove_boilerplate, lambda docs: set_join.first_of_each_group(docs, 5, 80)])
def test_columns_of_any_name_pass_through(spark, operator):
    names = ["_key", "_text", "_lines", "_found", "a.b", "line", "class", "removed_lines"]
    docs = table(spark, [sentence(i) for i in range(5)], source=list("vwxyz")).select("doc_id", "text", "source", *[F.col("doc_id").alias(n) for n in names])
    got = operator(docs)
    assert got.columns == docs.columns
    assert all(r[n] == r.doc_id for r in got.collect() for n in names[:-1]) and got.count() == 5
