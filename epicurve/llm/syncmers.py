"""Document fingerprints from closed syncmers, in DataFrame operations alone.

A text is read as a row of units, its words.  A run of five units is chosen as an
anchor if, among the hashes of the four pairs inside it, the smallest is the first or
the last.  The choice depends on nothing outside the run, so a passage has the same
anchors wherever it stands, and an edit only moves the anchors it touches.

In scripts without blanks each character is a word, in texts of any length.  Texts of few words
also get anchors from their characters, in windows of four.

All anchors with their places say which passages two texts share, however long the texts are
(``shared_passages``).  The fingerprint only sums them up: it holds the ``SKETCH`` smallest anchor hashes of words, and as many of characters.  Two
fingerprints estimate the share of anchors that the texts have in common (exactly so for
shorter texts).  They are compared by characters if both texts have such anchors, else by words, so a
text that grows past ``FEW_WORDS`` stays like its old self.  The last bit of a hash tells its kind.

Defined results: null counts as an empty text, whose fingerprint is empty; two empty
fingerprints are alike (1.0), an empty one is like no other (0.0).  A text too short for an anchor is
known by the hash of the whole text, as if it were one of characters.  Repeated rows have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicurve.llm.common import partitions, text_or_empty

SKETCH = 64
#: Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Texts with fewer words also use their characters.
FEW_WORDS = 64
#: The last bit of the hashes of each kind of anchor.
WORDS, LETTERS = 0, 1
#: How many words or characters an anchor covers, by kind.
COVERS = [5, 8]
#: So many anchors in line make a shared passage.
IN_LINE = 4
#: Ranges of ids per shuffle partition when documents are put in order.
RANGES = 8


def _of_kind(value: Column, kind: int) -> Column:
    """``value`` with the last bit that marks ``kind``."""
    return value.bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(kind))


def _anchors(docs: DataFrame, units: str, out: str, kind: int) -> DataFrame:
    """Add the anchors of the unit hashes in ``units``: an array of ``hash`` and ``at`` (the first unit)."""
    pairs = F.transform(units, lambda x, i: F.xxhash64(x, F.get(units, i + 1)))
    docs = docs.withColumn("_pairs", F.when(F.size(units) > 1, F.slice(pairs, 1, F.size(units) - 1)))
    pair = lambda i: F.get("_pairs", i)

    def anchor(x: Column, i: Column) -> Column:
        closed = F.least(x, pair(i + 3)) <= F.least(pair(i + 1), pair(i + 2))
        run = F.struct(_of_kind(F.xxhash64(x, pair(i + 2), pair(i + 3)), kind).alias("hash"), i.alias("at"))
        return F.when(pair(i + 3).isNotNull() & closed, run)

    found = F.filter(F.transform("_pairs", anchor), lambda a: a.isNotNull())
    return docs.withColumn(out, found).drop("_pairs")


def with_anchors(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``word_anchors`` and ``letter_anchors`` (null where characters are not used).

    Each is an array of ``hash`` and ``at``, the number of the word or character it begins with.
    """
    whole = text_or_empty(text)
    spaced = F.when(whole.rlike(UNSPACED), F.regexp_replace(whole, f"({UNSPACED})", " $1 ")).otherwise(whole)
    docs = docs.withColumn("_words", F.split(spaced, r"\s+"))
    docs = docs.withColumn("_letters", F.when(F.size("_words") < FEW_WORDS, F.split(text_or_empty(text), "")))
    windows = F.transform("_letters", lambda c, i: F.xxhash64(c, *[F.get("_letters", i + d) for d in (1, 2, 3)]))
    docs = docs.withColumn("_windows", windows).withColumn("_units", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = _anchors(_anchors(docs, "_units", "word_anchors", WORDS), "_windows", "letter_anchors", LETTERS)
    return docs.drop("_words", "_letters", "_windows", "_units")


def all_anchors() -> Column:
    """The anchors of both kinds that ``with_anchors`` added, in one array."""
    none = F.array().cast("array<struct<hash: bigint, at: int>>")
    return F.concat(F.coalesce("word_anchors", none), F.coalesce("letter_anchors", none))


def shared_passages(left: DataFrame, right: DataFrame, least: int = IN_LINE) -> DataFrame:
    """The passages that texts of ``left`` and texts of ``right`` have in common.

    Both tables have ``doc_id`` and ``anchors`` (see ``all_anchors``).  Anchors that two texts share at the
    same distance from each other form one passage, if there are at least ``least``.  Returns
    ``left_id, right_id, unit`` (word or character), ``left_at, right_at`` (the first unit in
    each text), ``length`` (up to the last common anchor) and ``anchors``, their number.
    """

    def placed(docs: DataFrame, side: str) -> DataFrame:
        # Not explode: its test for empty arrays would compute the anchors again, inside out.
        rows = docs.select(F.col("doc_id").alias(f"{side}_id"), F.explode_outer("anchors").alias("a"))
        return rows.select(f"{side}_id", F.col("a.hash").alias("hash"), F.col("a.at").alias(f"{side}_at"))

    met = placed(left, "left").join(placed(right, "right"), "hash")
    letters = (F.col("hash").bitwiseAND(F.lit(1)) == LETTERS).alias("_letters")
    covered = F.when(F.col("_letters"), COVERS[LETTERS]).otherwise(COVERS[WORDS])
    lined = met.groupBy("left_id", "right_id", letters, (F.col("left_at") - F.col("right_at")).alias("_offset")).agg(
        F.min("left_at").alias("left_at"),
        F.min("right_at").alias("right_at"),
        F.max("left_at").alias("_last"),
        F.countDistinct("left_at").alias("anchors"),
    )
    return lined.where(F.col("anchors") >= least).select(
        "left_id",
        "right_id",
        F.when(F.col("_letters"), "character").otherwise("word").alias("unit"),
        "left_at",
        "right_at",
        (F.col("_last") - F.col("left_at") + covered).alias("length"),
        "anchors",
    )


def with_sketch(docs: DataFrame, out: str, text: str = "text") -> DataFrame:
    """Add the fingerprint of ``text`` as an array of hashes: those of words, then those of
    characters, the smallest of each first."""
    none = F.array().cast("array<bigint>")
    hashes = lambda name: F.coalesce(F.transform(name, lambda a: a["hash"]), none)
    least = lambda name: F.slice(F.sort_array(F.array_distinct(hashes(name))), 1, SKETCH)
    docs = with_anchors(docs, text).withColumn("_least", F.concat(least("word_anchors"), least("letter_anchors")))
    whole = F.when(text_or_empty(text) == "", none).otherwise(F.array(_of_kind(F.xxhash64(text), LETTERS)))
    return docs.withColumn(out, F.when(F.size("_least") > 0, F.col("_least")).otherwise(whole)).drop(
        "_least", "word_anchors", "letter_anchors"
    )


def likeness(a: str, b: str) -> Column:
    """The estimated share of common anchors of two fingerprints: those in both among the
    smallest of either, of a kind that both have."""

    def share(kind: int) -> Column:
        x, y = [F.filter(s, lambda h: h.bitwiseAND(F.lit(1)) == kind) for s in (a, b)]
        least = F.slice(F.sort_array(F.array_union(x, y)), 1, SKETCH)
        return F.size(F.array_intersect(F.array_intersect(x, y), least)) / F.greatest(F.size(least), F.lit(1))

    # Characters stand last, so the last hash tells whether there are any.
    letters = lambda s: F.coalesce(F.get(s, F.size(s) - 1).bitwiseAND(F.lit(1)) == LETTERS, F.lit(False))
    alike = F.when(letters(a) & letters(b), share(LETTERS)).otherwise(share(WORDS))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(alike)


def as_text(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, out: str) -> DataFrame:
    """Add the fingerprint ``out`` of each text, and ``next``: text and fingerprint of the
    document that follows by ``doc_id``.

    After the last comes the first; rows with the same id follow each other by the hash of their text.
    Documents are dealt into ranges of ids with about equal numbers, ordered within each
    range, and only the last one of a range looks up the first of the next range.
    """
    spark = docs.sparkSession
    n = RANGES * partitions(spark)
    steps = [i / n for i in range(1, n)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 20 * n)).first()[0] or []))
    table = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")

    def further(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) <= F.col("doc_id")), at + step).otherwise(at)

    jumps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))]) if bounds else F.array().cast("array<int>")
    place = F.struct("doc_id", F.xxhash64("text").alias("tie"))
    dealt = docs.withColumn("_range", F.aggregate(jumps, F.lit(0), further)).withColumn("_place", place)

    # One row per range from here: which document it begins with, and that document's columns.
    begins = dealt.groupBy("_range").agg(F.min("_place").alias("_first"))
    everywhere = Window.orderBy("_range")
    before = F.coalesce(F.lag("_range").over(everywhere), F.max("_range").over(Window.partitionBy()))
    begins = begins.select(before.alias("_before"), "_first")
    edges = dealt.join(F.broadcast(begins), F.col("_place").eqNullSafe(F.col("_first")))
    edges = edges.groupBy("_before").agg(F.first("text").alias("text"))
    edges = with_sketch(edges, out).select("_before", F.struct("text", out).alias("_edge"))

    inside = F.lead(F.struct("text", out)).over(Window.partitionBy("_range").orderBy("_place"))
    ordered = with_sketch(dealt, out).withColumn("_inside", inside)
    joined = ordered.join(edges, (F.col("_range") == F.col("_before")) & F.col("_inside").isNull(), "left")
    return joined.select(*docs.columns, out, F.coalesce("_inside", "_edge").alias("next"))
