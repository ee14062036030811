"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  The pieces
are dealt at random into groups of bounded size, and each group is packed on its own
by first-fit decreasing: the pieces in order of falling length, each into the first
sequence with room for it.  A tournament tree over the free room of the sequences
finds that one in logarithmic time.

Defined results: a null or empty text is the end id alone.  Every id lies in exactly
one piece.  Repeated rows and repeated ids are packed as documents of their own.  An
empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.chunks import WordEncoder
from epicurve.llm.common import kept_by_worker, map_batches, once, slices

SEQUENCE = 4096
#: Pieces packed together: enough for close fits, few enough for one task.
GROUP = 50_000


class Room:
    """A tournament tree over bins: each node holds the most room below it."""

    def __init__(self, bins: int, size: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [size] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put a piece into the first bin with room: the bin and the room it had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bin, room = node - self.leaves, most[node]
        most[node] = room - size
        node //= 2
        while node:
            left, right = most[2 * node], most[2 * node + 1]
            higher = left if left > right else right
            if most[node] == higher:
                break
            most[node] = higher
            node //= 2
        return bin, room


def first_fit_decreasing(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    room = Room(len(lengths), size)
    placed = [room.take(n) for n in lengths[order].tolist()]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins[order] = [b for b, _ in placed]
    offsets[order] = [size - r for _, r in placed]
    return bins, offsets


def token_pieces(docs: DataFrame, definition: str, end_id: int, size: int = SEQUENCE) -> DataFrame:
    """Tokenize every text, close it with ``end_id`` and cut it into pieces of at most ``size``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def make():
        encoder = kept_by_worker(f"packing {hash(definition)}", lambda: WordEncoder(definition))
        end = np.array([end_id], "<u4").tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = batch.column("doc_id").to_pylist()
            rows = []
            for a, b in slices(texts, 4_000_000):
                for key, ids in zip(keys[a:b], encoder(texts[a:b]), strict=True):
                    ids += end
                    for i in range(0, len(ids), 4 * size):
                        piece = ids[i : i + 4 * size]
                        rows.append((key, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        return step

    return map_batches(docs.select("doc_id", "text"), make, ", ".join(f"{n} bigint" for n in names))


def pack(pieces: DataFrame, size: int = SEQUENCE, group: int = GROUP, seed: int = 0) -> DataFrame:
    """Assign pieces (with a ``length`` of at most ``size``) to sequences.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps.  Groups come from a seeded hash of the piece, so a repeated task packs the
    same way.
    """
    pieces = once(pieces)
    groups = max(1, round(pieces.count() / group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns, F.lit(seed)), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), size)
        first = table.column("_group")[0].as_py() << 32
        table = table.drop_columns(["_group"])
        return table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("_group").applyInArrow(run, schema)
