"""Exact Jaccard join of documents on their word shingles, and the groups it links.

Two documents link when the shingles they share are at least ``percent`` of all
shingles they have together.  All shingles have one global order, the rare ones
first, and the order is cut into fragments:

1. The first fragment of a document is the shortest one that a linked document must
   also meet (the prefix).  Documents that share none of it are never compared, and
   the number they share there bounds what they can share at all.  Where frequent
   shingles alone cannot make a link, only the rare ones count: the edits that near copies
   of one text each have of their own keep them apart.
2. For the pairs that are left, the overlaps of the other fragments are counted
   separately, each fragment on its own, and summed per pair.

Copies have equal sets and count as one class.  In a group of near copies, each class is
first compared with a few chosen partners; once they are linked, only pairs
across the groups found so far still have to be compared.  So a group of n near copies
costs about n comparisons, and no link between groups can be missed.

The order needs the frequent shingles only roughly: a table of fixed size holds a
frequency level per hash slot.  Collisions change the order, never the result.

Defined results: documents without words (or without text) have no shingles and link with
nothing.  Fewer words than a shingle needs make one shingle.  Repeated rows are copies.
Documents without an id take part in groups, but give them no name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import attach, give_back_memory, map_batches, once, slices, worker_cache
from epicurve.llm.components import components
from epicurve.llm.shingles import Powers, scramble, shingle_sets

#: Slots of the fixed-size tables that travel with the tasks (one byte each).
SLOT_BITS = 23
BLOCK_BITS = 16
#: Shingles in more documents than this go to the end of the order.
FREQUENT = 32
#: The order is cut into this many fragments; the last one holds the frequent shingles.
FRAGMENTS = 8
PARITIES = ["p0", "p1", "p2", "p3"]
#: Characters hashed at once, unless a single text is longer.
AT_ONCE = 1_000_000
#: Shingles counted together in one task.
COUNTED = 8_000_000
#: Rounds in which classes meet chosen partners before all remaining pairs are compared, and
#: how many of their shingles they use for that.
ROUNDS, OPENING = 2, 4


def slot_table(df: DataFrame, slot: str, level: str) -> np.ndarray:
    """A byte per slot: the highest ``level`` of its rows, 0 without any.

    The table has 2**SLOT_BITS bytes, whatever the input.
    """
    top = df.groupBy(F.col(slot).alias("slot")).agg(F.max(level).alias("level"))

    def block(rows: pa.Table) -> pa.Table:
        values = np.zeros(1 << BLOCK_BITS, np.uint8)
        slots = rows.column("slot").to_numpy()
        values[slots & ((1 << BLOCK_BITS) - 1)] = rows.column("level").to_numpy()
        return pa.table({"block": pa.array([int(slots[0]) >> BLOCK_BITS]), "values": pa.array([values.tobytes()])})

    blocks = top.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInArrow(block, "block bigint, values binary")
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    for number, values in blocks.collect():
        table[number << BLOCK_BITS : (number + 1) << BLOCK_BITS] = np.frombuffer(values, np.uint8)
    return table


def each_set(texts: list[str | None], size: int, powers: Powers) -> Iterator[np.ndarray]:
    whole = [t or "" for t in texts]
    for a, b in slices(whole, AT_ONCE):
        yield from shingle_sets(whole[a:b], size, powers)


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """Frequency levels by hash slot, from shingles that repeat within a task's documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache().clear()
        powers, waiting, n = Powers(), np.empty(COUNTED, np.uint64), 0

        def repeated(held: np.ndarray) -> pa.RecordBatch:
            held.sort()  # in place: these are most of what a worker holds
            again = np.flatnonzero(held[1:] == held[:-1])
            first = np.flatnonzero(np.diff(again, prepend=-2) > 1)
            times = np.diff(first, append=len(again)) + 1
            return pa.RecordBatch.from_arrays([pa.array(held[again[first]].view(np.int64)), pa.array(times)], ["shingle", "times"])

        for batch in batches:
            for shingles in each_set(batch.column("text").to_pylist(), size, powers):
                for some in np.split(shingles, range(COUNTED, len(shingles), COUNTED)):
                    if n + len(some) > COUNTED:
                        yield repeated(waiting[:n])
                        n = 0
                    waiting[n : n + len(some)] = some
                    n += len(some)
        yield repeated(waiting[:n])
        del waiting
        give_back_memory()

    counted = docs.select("text").mapInArrow(count, "shingle bigint, times bigint")
    frequent = counted.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") > FREQUENT)
    slots = frequent.select(
        F.col("shingle").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot"), F.log2("times").cast("int").alias("level")
    )
    return slot_table(slots, "slot", "level")


def prefix_length(n: int, percent: int) -> int:
    """How many first shingles a set of ``n`` needs so that every linked set meets one of them."""
    return n - (percent * n + 99) // 100 + 1


def parities(shingles: np.ndarray) -> list[int]:
    """Whether the number of shingles is odd in each of 256 ranges of hashes, as four 64-bit words.

    Where two sets differ in a bit, they differ in a shingle: the differing bits never
    exceed the shingles that only one of them has.
    """
    odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def class_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    with np.errstate(over="ignore"):
        mixed = scramble(np.array([shingles.sum() + np.uint64(len(shingles)), np.bitwise_xor.reduce(shingles)]))
        return int(scramble(mixed[:1] * np.uint64(3) + mixed[1:]).view(np.int64)[0])


def first_fragments(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``doc_id, n`` (shingles), ``frequent`` (how many of them are), ``class``, ``prefix``,
    ``opening`` and ``p0`` to ``p3`` (the parities) of every document.

    Linked documents that share no rare shingle share at least ``percent`` of each one's
    shingles among the frequent ones.  A document with fewer leaves them out of its prefix.

    The opening holds the smallest hashes whatever their frequency: near copies of a much
    copied text share those, while their prefixes begin with what was edited.
    """

    def make():
        powers = Powers()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            count, common, names, firsts, openings, odd = [], [], [], [], [], []
            for s in each_set(batch.column("text").to_pylist(), size, powers):
                count.append(len(s))
                names.append(class_id(s) if len(s) else None)
                openings.append(s[:OPENING].view(np.int64))
                odd.append(parities(s))
                level = levels[(s & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)]
                common.append(np.count_nonzero(level))
                length = prefix_length(len(s), percent)
                if 100 * common[-1] < percent * len(s):
                    length = min(length, len(s) - common[-1])
                firsts.append(s[np.argsort(level, kind="stable")[:length]].view(np.int64) if len(s) else None)
            arrays = [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (count, common, names)], *[pa.array(x, pa.list_(pa.int64())) for x in (firsts, openings)]]
            arrays += [pa.array([o[i] for o in odd], pa.int64()) for i in range(4)]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "frequent", "class", "prefix", "opening", *PARITIES])

        return step

    schema = "doc_id bigint, n bigint, frequent bigint, class bigint, prefix array<bigint>, opening array<bigint>"
    return map_batches(docs.select("doc_id", "text"), make, schema + "".join(f", {p} bigint" for p in PARITIES))


def fragments(docs: DataFrame, size: int, chosen: np.ndarray, levels: np.ndarray) -> DataFrame:
    """The sets of the documents whose slot is marked in ``chosen``, a row for each fragment of the
    order: ``class, part, shingles``.  A few other documents may slip in."""

    def make():
        powers = Powers()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            wanted = [i for i, slot in enumerate(batch.column("slot").to_pylist()) if chosen[slot]]
            names, numbers, parts = [], [], []
            texts = batch.column("text").take(pa.array(wanted, pa.int64())).to_pylist()
            for s in each_set(texts, size, powers):
                if not len(s):
                    continue
                frequent = levels[(s & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)] > 0
                rare = (s >> np.uint64(32)) * np.uint64(FRAGMENTS - 1) >> np.uint64(32)
                part = np.where(frequent, FRAGMENTS - 1, rare.astype(np.int64))
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                names += [class_id(s)] * len(found)
                numbers += found.tolist()
                parts += np.split(s[order].view(np.int64), starts[1:])
            arrays = [pa.array(names, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(arrays, ["class", "part", "shingles"])

        return step

    return map_batches(docs.select(slot_of("doc_id").alias("slot"), "text"), make, "class bigint, part int, shingles array<bigint>")


def slot_of(column: str):
    return F.xxhash64(column).bitwiseAND((1 << SLOT_BITS) - 1)


def linked(docs: DataFrame, size: int, percent: int, pairs: DataFrame, names: DataFrame, levels: np.ndarray) -> DataFrame:
    """The pairs (``x, n_x, y, n_y``) whose fragment overlaps add up to enough, as ``x, y``.

    Each fragment is joined and counted on its own, so no row ever holds a whole set.

    ``names`` has a ``doc_id`` for each ``class``; only those documents are read out again.
    """
    pairs = once(pairs)
    if pairs.isEmpty():
        return pairs.select("x", "y")
    involved = pairs.select(F.explode(F.array("x", "y")).alias("class")).distinct().join(names, "class")
    marked = slot_table(involved.select(slot_of("doc_id").alias("slot"), F.lit(1).alias("one")), "slot", "one")
    parts = fragments(docs, size, marked, levels)
    of = lambda side: parts.select(F.col("class").alias(side), "part", F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("x"), "x").join(of("y"), ["y", "part"])
    overlap = F.max(F.size(F.array_intersect("of_x", "of_y")))  # copies of a class have equal fragments
    counted = both.groupBy("x", "y", "n_x", "n_y", "part").agg(overlap.alias("shared"))
    total = counted.groupBy("x", "y", "n_x", "n_y").agg(F.sum("shared").alias("shared"))
    return once(total.where(F.expr(f"100 * shared >= {percent} * (n_x + n_y - shared)")).select("x", "y").distinct())


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document with its number of shingles and the group that links reach.

    Returns ``doc_id, n_shingles, component_id``: the smallest ``doc_id`` of the group.
    """
    levels = frequency_levels(docs, size)
    sets = once(first_fragments(docs, size, percent, levels))
    keyed = sets.where("class is not null")
    names = keyed.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    near = f"100 * least(n_x, n_y) >= {percent} * greatest(n_x, n_y)"

    # Near copies mostly share even the smallest hashes: link them to a partner there, the one
    # with the fewest rare shingles.  It has hardly any edits of its own, so most others are near it.
    openings = keyed.select(F.explode("opening").alias("token"), "class", "n", "frequent")
    met = openings.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    meeting = once(openings.join(met.select("token"), "token").distinct().withColumn("label", F.col("class")))
    links = None
    for turn in range(ROUNDS):
        order = F.struct(F.col("n") - F.col("frequent"), F.xxhash64("label", F.lit(turn)))
        partner = meeting.groupBy("token").agg(F.min_by(F.struct("class", "n", "label"), order).alias("to"))
        offers = meeting.join(partner, "token").where("label <> to.label").select(
            F.col("class").alias("x"), F.col("n").alias("n_x"), F.col("to.class").alias("y"), F.col("to.n").alias("n_y")
        )
        counted = offers.where(near).groupBy("x", "n_x", "y", "n_y").count()
        best = counted.groupBy("x", "n_x").agg(F.max_by(F.struct("y", "n_y", "count"), F.struct("count", "y")).alias("to"))
        likely = best.where((F.col("to.count") > 1) | (F.col("n_x") < 2 * OPENING))
        new = linked(docs, size, percent, likely.select("x", "n_x", "to.y", "to.n_y"), names, levels)
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        labels = components(links)
        meeting = once(labelled(meeting.drop("label"), labels))

    # Whatever is left lies across the groups found so far: compare all that meet in a prefix.
    rows = keyed.select("class", "n", "frequent", "prefix", *PARITIES)
    rows = rows.withColumn("label", F.col("class")) if links is None else labelled(rows, labels)
    rows = once(rows)
    tokens = rows.select(F.explode("prefix").alias("token"), "label")
    mixed = tokens.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    mixed = once(mixed.select("token"))
    marked = slot_table(mixed.select(F.col("token").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot"), F.lit(1).alias("one")), "slot", "one")
    met = across(marked_tokens(rows, marked).join(mixed, "token").distinct(), percent).where(near)
    counted = met.groupBy("x", "n_x", "y", "n_y").agg((F.count("*") + F.max("beyond")).alias("most"))
    possible = counted.where(F.expr(f"100 * most >= {percent} * (n_x + n_y - most)")).drop("most")
    new = linked(docs, size, percent, possible, names, levels)
    if not new.isEmpty():
        links = new if links is None else links.union(new)
        labels = components(links)

    found = keyed.groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    found = found.withColumn("label", F.col("class")) if links is None else labelled(found, labels)
    found = once(found)
    groups = once(found.groupBy("label").agg(F.min("first").alias("component_id"), F.count("*").alias("members")))
    by_class = attach(found.select("class", "label", "copies"), groups, "label", "members", F.col("class"))
    by_class = once(by_class.select("class", "component_id", "copies"))
    out = attach(sets.select("doc_id", F.col("n").alias("n_shingles"), "class"), by_class, "class", "copies", F.xxhash64("doc_id"))
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` of each ``class``: its own name while nothing links to it."""
    found = labels.withColumnRenamed("node", "class")
    return rows.join(found, "class", "left").withColumn("label", F.coalesce("label", "class"))


def marked_tokens(rows: DataFrame, marked: np.ndarray) -> DataFrame:
    """The tokens of each prefix whose slot is marked, with ``class, n`` and ``label``.

    ``rest`` is the number of shingles from the token on, ``before`` that of marked ones before it;
    ``rare`` is 1 for tokens that are not frequent.
    """
    kept = ["class", "n", "frequent", "label", *PARITIES]
    names = ["token", *kept, "before", "rest", "rare"]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            prefix = batch.column("prefix")
            tokens, sizes = prefix.flatten().to_numpy(), prefix.value_lengths().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            starts = np.cumsum(sizes) - sizes
            keep = marked[tokens & ((1 << SLOT_BITS) - 1)] > 0
            seen = np.append(0, np.cumsum(keep))
            before = seen[:-1] - seen[starts][owner]
            rest = batch.column("n").to_numpy()[owner] - (np.arange(len(tokens)) - starts[owner])
            rare = (rest > batch.column("frequent").to_numpy()[owner]).astype(np.int64)
            others = [batch.column(c).take(pa.array(owner[keep])) for c in kept]
            own = [pa.array(x[keep]) for x in (before, rest, rare)]
            return pa.RecordBatch.from_arrays([pa.array(tokens[keep]), *others, *own], names)

        return step

    return map_batches(rows, make, ", ".join(f"{n} bigint" for n in names))


def first_of_each_group(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``docs`` without those that link to another document with a smaller id.

    Of rows that repeat id and text one stays.  Documents without an id are told apart by
    their text, and stay only if nothing with a smaller key links to them.
    """
    # Plain names inside, so that no other column can be taken for one of these.
    plain = docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])
    text = F.xxhash64("text")
    keyed = plain.withColumns({"_key": F.coalesce("doc_id", text), "_text": text})
    groups = similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), size, percent)
    staying = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    # Both steps need the rows of a key together, so the texts are shuffled once.
    return keyed.join(staying, "_key", "left_semi").dropDuplicates(["_key", "_text"]).select(plain.columns).toDF(*docs.columns)


def main_labels(rows: DataFrame) -> DataFrame:
    """The most frequent label of each token, the largest of equally frequent ones: ``token, main, labels``.

    Both sides of a join may compute this anew, so it must not depend on the order of the rows.
    """
    counted = rows.groupBy("token", "label").count()
    return counted.groupBy("token").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels"))


def across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes with different labels that share a token and could be linked, once per token.

    The most frequent label of a token only meets the others, so a group that has
    already been linked costs nothing.  Two classes can share at most what both have met before
    the token and what both have from it on, and at most half of all that their parities leave
    in common; pairs for which either is too little are left out.

    Pairs whose frequent shingles could not link them even if they shared them all meet only at
    rare tokens.  ``beyond`` bounds what a pair shares besides the tokens where it meets.
    """
    mixed = rows.join(main_labels(rows).where("labels > 1").drop("labels"), "token")
    of = lambda side: [F.col(c).alias(f"{c}_{side}") for c in ("n", "frequent", "label", "before", "rest", *PARITIES)]
    x = mixed.where("label <> main").select("token", "rare", F.col("class").alias("x"), *of("x"))
    y = mixed.select("token", "main", F.col("class").alias("y"), *of("y"))
    most = "(least(before_x, before_y) + least(rest_x, rest_y))"
    apart = F.expr("label_x <> label_y and (label_y = main or x < y)")
    enough = F.expr(f"100 * {most} >= {percent} * (n_x + n_y - {most})")
    differ = " + ".join(f"bit_count({p}_x ^ {p}_y)" for p in PARITIES)
    alike = F.expr(f"(100 + {percent}) * (n_x + n_y - ({differ})) >= {2 * percent} * (n_x + n_y)")
    common = f"(100 + {percent}) * least(frequent_x, frequent_y) >= {percent} * (n_x + n_y)"
    pairs = x.join(y, "token").where(apart & enough & alike & F.expr(f"rare = 1 or {common}"))
    after = [f"(({percent} * n_{s} + 99) div 100 - 1)" for s in "xy"]  # shingles after the prefix
    unseen = ", ".join(f"{a} - frequent_{s}" for a, s in zip(after, "xy", strict=True))
    beyond = f"if({common}, greatest({', '.join(after)}), least(frequent_x, frequent_y) + greatest(0, {unseen}))"
    first = F.col("x") < F.col("y")
    turned = [("x", "y"), ("n_x", "n_y"), ("y", "x"), ("n_y", "n_x")]
    return pairs.select(*[F.when(first, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in turned], F.expr(beyond).alias("beyond"))
