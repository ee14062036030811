"""Near duplicates among embeddings: the vectors that link by their cosine, and the groups they form.

Each of several passes sorts all vectors by a key of random bits: bit i says on which side of
the i-th random plane a vector lies.  Close vectors mostly share their first bits and so lie close
to each other in the order, where overlapping windows compare them exactly.  A pair that one
pass parts meets in another, so the groups are joined across passes.  The number of passes
follows from the size of the table and the wanted recall of pairs right at the threshold; closer
pairs are found more surely.

The windows find the groups.  How many links each vector has is then counted within its group, so
a group larger than a window loses none:

* Vectors within half the threshold's angle of the group's first vector (its core) all link with
  each other.  They are only counted, however many they are.
* All others are compared with every member of their group, in blocks of bounded size.  This
  part grows with the vectors outside the core times the group's size.

Defined results: vectors that are null, empty, zero, or hold null or non-finite components link with
nothing, and vectors of different lengths never link.  Rows without an id link with nothing.  Rows
that repeat an id count as one vector and get the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import attach, map_batches, once
from epicurve.llm.components import components

#: Vectors that a window moves on by; each window compares twice as many.
STEP = 128
#: Most vectors of a group compared with as many others at once.
BLOCK = 1000
#: Planes in a key.
BITS = 63


def passes(n: int, cosine: float, recall: float) -> int:
    """How many passes bring this share of the pairs at the threshold together.

    They must agree in as many bits as leave a window's worth of vectors, and two more,
    since real vectors are not spread evenly.
    """
    agree = (1 - math.acos(cosine) / math.pi) ** max(math.log2(max(n, 1) / STEP) + 2, 1)
    return max(math.ceil(math.log(1 - recall) / math.log(1 - agree)), 2)


def unit(raw: pa.Array, size: int, kind: str) -> np.ndarray:
    """Vectors of one length from their bytes, brought to length 1 in double precision."""
    vectors = np.frombuffer(b"".join(raw.to_pylist()), kind).reshape(-1, size).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(rows: DataFrame, kind: str) -> DataFrame:
    """``vec_id, size, raw`` of the vectors that can link, one per id."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, sizes, raws = [], [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                values = values.to_numpy()
                if np.isfinite(values).all() and values.any():
                    ids.append(vec_id)
                    sizes.append(len(values))
                    raws.append(values.astype(kind).tobytes())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(raws, pa.binary())], ["vec_id", "size", "raw"])

        return step

    found = map_batches(rows.where("vec_id is not null").select("vec_id", "embedding"), make, "vec_id bigint, size int, raw binary")
    one = found.groupBy("vec_id").agg(F.min(F.struct("size", "raw")).alias("one"))
    return one.select("vec_id", "one.size", "one.raw")


def sorting_keys(vectors: DataFrame, kind: str, turns: int) -> DataFrame:
    """Every vector once per pass, with its key there."""

    def make():
        planes: dict[int, np.ndarray] = {}

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes = batch.column("size").to_numpy()
            keys = np.zeros((turns, batch.num_rows), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, turns * BITS))
                own = np.flatnonzero(sizes == size)
                above = unit(batch.column("raw").take(pa.array(own)), size, kind) @ planes[size] > 0
                weights = np.int64(1) << np.arange(BITS - 1, -1, -1)
                keys[:, own] = (above.reshape(len(own), turns, BITS) @ weights).T
            again = batch.take(pa.array(np.tile(np.arange(batch.num_rows), turns)))
            turn = np.repeat(np.arange(turns, dtype=np.int32), batch.num_rows)
            return pa.RecordBatch.from_arrays([pa.array(turn), pa.array(keys.ravel()), *again.columns], ["turn", "key", *again.schema.names])

        return step

    return map_batches(vectors, make, "turn int, key bigint, vec_id bigint, size int, raw binary")


def joined(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From a table of who is near whom: all that are near another one, and the first of each one's group."""
    linked = np.flatnonzero(near.sum(1) > 1)
    near = near[np.ix_(linked, linked)]
    first = np.arange(len(linked))
    while len(linked):
        lower = np.where(near, first, len(linked)).min(1)
        if (lower == first).all():
            break
        first = lower
    return linked, linked[first]


def window_links(ordered: DataFrame, kind: str, cosine: float) -> DataFrame:
    """Links ``x, y`` that hold together all vectors linked within a window."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ids, vectors = None, np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            run = np.stack([batch.column(c).to_numpy() for c in ("turn", "size")])
            starts = [0, *(np.flatnonzero((run[:, 1:] != run[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if a == b:
                    continue
                new_ids = batch.column("vec_id").to_numpy()[a:b]
                new = unit(batch.column("raw").slice(a, b - a), int(run[1, a]), kind)
                if before == tuple(run[:, a]):
                    new_ids, new = np.concatenate([ids, new_ids]), np.concatenate([vectors, new])
                x, y = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for start in range(0, max(len(new) - STEP, 1), STEP):
                    window = new[start : start + 2 * STEP]
                    linked, first = joined(window @ window.T >= cosine)
                    x.append(new_ids[start + linked])
                    y.append(new_ids[start + first])
                before, ids, vectors = tuple(run[:, a]), new_ids[-STEP:], new[-STEP:]
                x, y = np.concatenate(x), np.concatenate(y)
                yield pa.RecordBatch.from_arrays([pa.array(x[x != y]), pa.array(y[x != y])], ["x", "y"])

    return ordered.mapInArrow(compare, "x bigint, y bigint")


def with_core(members: DataFrame, kind: str, cosine: float) -> DataFrame:
    """Whether each member lies so close to the ``first`` of its group that all such members link."""
    # A little more than needed, so that rounding cannot let a pair in.
    close = math.sqrt((1 + cosine) / 2) + 1e-9

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, core = batch.column("size").to_numpy(), np.zeros(batch.num_rows, bool)
            for size in np.unique(sizes).tolist():
                own = pa.array(np.flatnonzero(sizes == size))
                one, other = (unit(batch.column(c).take(own), size, kind) for c in ("raw", "first"))
                core[own.to_numpy()] = (one * other).sum(1) >= close
            kept = [batch.column(c) for c in ("vec_id", "size", "raw", "label")]
            return pa.RecordBatch.from_arrays([*kept, pa.array(core)], ["vec_id", "size", "raw", "label", "core"])

        return step

    return map_batches(members, make, "vec_id bigint, size int, raw binary, label bigint, core boolean")


def links_beyond_cores(members: DataFrame, kind: str, cosine: float) -> DataFrame:
    """``vec_id, n``: links in which at least one side lies outside its group's core.

    ``members`` carries how many of its group lie ``outside`` and ``all`` its members.  Both are dealt
    out over blocks of bounded size, and each block of outsiders meets each block of members.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    open_groups = members.where("outside > 0")
    kept = ["label", "vec_id", "size", "raw", "core"]
    some = open_groups.select(*kept, F.lit(False).alias("outsider"), own("all").alias("one"), every("outside").alias("other"))
    others = open_groups.where("not core").select(*kept, F.lit(True).alias("outsider"), every("all").alias("one"), own("outside").alias("other"))

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        outsider, core, ids = (rows.column(c).to_numpy() for c in ("outsider", "core", "vec_id"))
        vectors = unit(rows.column("raw"), rows.column("size")[0].as_py(), kind)
        near = vectors[~outsider] @ vectors[outsider].T >= cosine
        near &= ids[~outsider][:, None] != ids[outsider]
        # Links between two outsiders are counted on the outsiders' side alone.
        inner = core[~outsider]
        found = np.concatenate([ids[~outsider][inner], ids[outsider]])
        return pa.table({"vec_id": found, "n": np.concatenate([near.sum(1)[inner], near.sum(0)]).astype(np.int64)})

    counted = some.union(others).groupBy("label", "one", "other").applyInArrow(count, "vec_id bigint, n bigint")
    return counted.groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_duplicates(rows: DataFrame, cosine: float = 0.9, recall: float = 0.95) -> DataFrame:
    """For each row of ``rows`` (``vec_id, embedding``): ``vec_id, n_links`` (how many others it links
    with), ``component_id`` (the smallest id that links reach) and ``kept`` (it is that one)."""
    kind = "<f4" if rows.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>" if kind == "<f4" else "array<double>").alias("embedding"))
    vectors = once(usable(rows, kind))
    # Equal keys are mixed anew in each pass, so that no row of copies is always cut at the same place.
    order = ["turn", "size", "key", F.xxhash64("vec_id", "turn")]
    keyed = sorting_keys(vectors, kind, passes(vectors.count(), cosine, recall))
    labels = components(once(window_links(keyed.repartitionByRange(*order).sortWithinPartitions(*order), kind, cosine)))

    groups = labels.groupBy("label").agg(F.count("*").alias("all"))
    groups = once(groups.join(vectors.select(F.col("vec_id").alias("label"), F.col("raw").alias("first")), "label"))
    members = vectors.join(labels.withColumnRenamed("node", "vec_id"), "vec_id")
    members = once(with_core(attach(members, groups, "label", "all", F.col("vec_id")), kind, cosine))
    sizes = once(members.groupBy("label").agg(F.count("*").alias("all"), F.count_if(~F.col("core")).alias("outside")))
    members = attach(members, sizes, "label", "all", F.col("vec_id"))
    beyond = links_beyond_cores(members, kind, cosine)
    inside = F.when(F.col("core"), F.col("all") - F.col("outside") - 1).otherwise(0)
    linked = members.join(beyond, "vec_id", "left").select("vec_id", "label", (inside + F.coalesce("n", F.lit(0))).alias("n_links"))
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("label", "vec_id").alias("component_id"),
        F.coalesce("label", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
