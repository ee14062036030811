"""Token ids of a corpus as flat binary files with constant-time access by document.

File format.  A store is a folder of shards ``part-NNNNN...``, in ascending order of
document id.  A shard begins with the raw ids of its documents as little-endian
16-bit integers, each document closed by the end id 0, so a trainer can map
the file and read ids in place.  An index follows, then a fixed tail:

===============  ==========================================================
pilots           int32 per bucket: how the keys of the bucket are placed
fingerprints     uint64 per key: the mixed key, which tells a key from strangers
first            uint32 per key: number of its first document in the shard
starts           uint64 per document, and one more: its first id in the shard
tail             uint64 each: keys, buckets, documents, documents without key;
                 then the number of ids, big-endian
===============  ==========================================================

The index is a minimal perfect hash: n keys occupy exactly n places.  A lookup mixes
the key, reads one pilot, one fingerprint and one place, whatever the size of the
shard.

Spark writes the files, so a lost executor only repeats its shard, and any file
system Spark writes to will do.

Defined results: a null text counts as empty and has only the end id.  Documents
without an id come first and are not in the index; repeated ids keep all their
documents, next to each other.  An empty table gives a store without documents.
Other columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurve.llm.chunks import ByteEncoder
from epicurve.llm.common import kept_by_worker, map_batches, partitions, slices, text_or_empty

END = b"\0\0"
TAIL = "<4Q"
TAIL_BYTES = 40
#: Text in one shard, unless a single document is longer.
SHARD_BYTES = 32_000_000
MASK = (1 << 64) - 1
KEYS_PER_BUCKET = 4


def mix(keys: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys (the finaliser of splitmix64)."""
    x = keys.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(mixed: np.ndarray) -> np.ndarray:
    """The keys that ``mix`` scrambled."""

    def unshift(x: np.ndarray, by: int) -> np.ndarray:
        y = x
        for _ in range(64 // by):
            y = x ^ (y >> np.uint64(by))
        return y

    x = unshift(mixed, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = unshift(x, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return unshift(x, 30).astype(np.int64)


def places(marks: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """The place of each fingerprint among ``n``, under the pilot of its bucket.

    A negative pilot names the place itself; buckets with a single key use that.
    """
    moved = marks + pilots.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spread = (mix(moved) % np.uint64(n)).astype(np.int64)
    return np.where(pilots < 0, -pilots.astype(np.int64) - 1, spread)


def minimal_perfect_hash(fingerprints: np.ndarray) -> np.ndarray:
    """Pilots that give every fingerprint (all distinct) a place of its own in 0..n-1."""
    n = len(fingerprints)
    buckets = n // KEYS_PER_BUCKET + 1
    pilots = np.zeros(buckets, np.int32)
    bucket = (fingerprints >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    groups = np.split(fingerprints[order], starts[1:])
    taken = bytearray(n)
    free = 0
    for k in sorted(range(len(groups)), key=lambda k: -len(groups[k])):
        keys = groups[k].tolist()
        if len(keys) == 1:
            while taken[free]:
                free += 1
            pilots[int(names[k])], taken[free] = -free - 1, 1
            continue
        pilot = 0
        while True:
            places = {_place(key, pilot, n) for key in keys}
            if len(places) == len(keys) and not any(taken[p] for p in places):
                break
            pilot += 1
        pilots[int(names[k])] = pilot
        for p in places:
            taken[p] = 1
    return pilots


def _place(key: int, pilot: int, n: int) -> int:
    """``places`` for one key, without the cost of an array."""
    x = (key + pilot * 0x9E3779B97F4A7C15) & MASK
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & MASK
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & MASK
    return (x ^ (x >> 31)) % n


def index_bytes(keys: list[int | None], sizes: list[int]) -> bytes:
    """The index of a shard whose documents have these keys (sorted, nulls first) and sizes."""
    unkeyed = sum(k is None for k in keys)
    own, first = np.unique(np.array(keys[unkeyed:], np.int64), return_index=True)
    marks = mix(own)
    pilots = minimal_perfect_hash(marks)
    if len(marks):
        bucket = (marks >> np.uint64(32)) % np.uint64(len(pilots))
        at = places(marks, pilots[bucket.astype(np.int64)], len(marks))
        marks[at], first[at] = marks.copy(), first.copy()
    starts = np.append(0, np.cumsum(np.array(sizes, np.uint64), dtype=np.uint64))
    parts = [pilots.astype("<i4"), marks.astype("<u8"), (first + unkeyed).astype("<u4"), starts.astype("<u8")]
    return b"".join([p.tobytes() for p in parts]) + struct.pack(TAIL, len(marks), len(pilots), len(keys), unkeyed) + struct.pack(">Q", sum(sizes))


class Shard:
    """A shard in memory: ids by document key."""

    def __init__(self, content: bytes):
        end = len(content) - len(END)
        keys, buckets, self.documents, self.unkeyed = struct.unpack_from(TAIL, content, end - TAIL_BYTES)
        at = end - TAIL_BYTES - 8 * (self.documents + 1) - 12 * keys - 4 * buckets
        read = lambda kind, n, start: np.frombuffer(content, kind, n, start)
        self.ids = read("<u2", at // 2, 0)
        self.pilots = read("<i4", buckets, at)
        self.fingerprints = read("<u8", keys, at + 4 * buckets)
        self.first = read("<u4", keys, at + 4 * buckets + 8 * keys)
        self.starts = read("<u8", self.documents + 1, at + 4 * buckets + 12 * keys).astype(np.int64)

    def keys(self) -> np.ndarray:
        """All keys of the shard, ascending."""
        return np.sort(unmix(self.fingerprints))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document of each key, or -1 for keys of other shards."""
        if not len(self.fingerprints):
            return np.full(len(keys), -1)
        marks = mix(keys)
        bucket = ((marks >> np.uint64(32)) % np.uint64(len(self.pilots))).astype(np.int64)
        at = places(marks, self.pilots[bucket], len(self.fingerprints))
        return np.where(self.fingerprints[at] == marks, self.first[at].astype(np.int64), -1)

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, with the end id."""
        return self.ids[self.starts[number] : self.starts[number + 1]]


def write_store(docs: DataFrame, path: str, definition: str, shards: int | None = None) -> None:
    """Encode every text with a byte-level tokenizer (its JSON text) and write a store to ``path``."""
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    if shards is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(partitions(docs.sparkSession), -(-size // SHARD_BYTES))
    tie = F.xxhash64("text")  # keeps documents with the same id apart and in a fixed order
    ordered = docs.repartitionByRange(shards, "doc_id", tie).sortWithinPartitions("doc_id", tie)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(f"token_store {hash(definition)}", lambda: ByteEncoder(definition))
        keys: list[int | None] = []
        sizes: list[int] = []
        for batch in batches:
            keys += batch.column("doc_id").to_pylist()
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts, 4_000_000):
                ids = encoder(texts[a:b])
                sizes += [len(i) // 2 + 1 for i in ids]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])
        yield pa.RecordBatch.from_arrays([pa.array([index_bytes(keys, sizes)], pa.binary())], ["ids"])

    # The text writer puts each value's bytes down as they are, then the separator: the end id.
    rows = ordered.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string"))
    rows.write.mode("overwrite").text(path, lineSep=END.decode())


def shard_files(spark: SparkSession, path: str, shards: list[int] | None = None) -> DataFrame:
    """The shards of a store, or some of them: ``shard`` (its place in the order) and ``content``."""
    names = "part-*" if shards is None else f"part-{{{','.join(f'{n:05d}' for n in shards)}}}-*"
    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(path)
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")


def read_store(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Every document of a store, found by its key.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` (with the
    end id), ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``shard``
    and, unless switched off, ``ids`` (packed 16-bit integers).
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows: list[tuple] = []
            for number, content in zip(*[batch.column(c).to_pylist() for c in ("shard", "content")], strict=True):
                shard = Shard(content)
                keys = shard.keys()
                first = shard.find(keys)
                last = np.append(first[1:], shard.documents)
                found = [(None, i) for i in range(shard.unkeyed)]
                found += [(k, i) for k, a, b in zip(keys.tolist(), first, last, strict=True) for i in range(a, b)]
                for key, i in found:
                    own = shard.document(i)
                    crc = zlib.crc32(own.astype("<u4").tobytes())
                    rows.append((number, key, int(shard.starts[i]), len(own), crc, own.tobytes() if ids else None))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["shard", "doc_id", "offset", "n_tokens", "ids_crc32", "ids"])

        return step

    kinds = "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    found = map_batches(shard_files(spark, path), make, kinds)
    # One row per shard, so this window stays small whatever the corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = (
        shard_sizes(spark, path)
        .select(F.col("shard").alias("_shard"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_base"))
    )
    joined = found.join(base, F.col("shard") == F.col("_shard"))
    columns = ["doc_id", (F.col("_base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "shard"]
    return joined.select(*columns, *["ids"] * ids)


def shard_sizes(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids in each shard, from the end of its tail: ``shard, tokens``."""
    total = F.expr(f"substring(content, -{8 + len(END)}, 8)")
    return shard_files(spark, path).select("shard", F.conv(F.hex(total), 16, 10).cast("bigint").alias("tokens"))


def directory(spark: SparkSession, path: str) -> DataFrame:
    """The range of keys in each shard: ``shard, low, high``.

    It is read from the shards on first use and then kept with the store.  Writing a
    store anew removes it.
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for number, content in zip(batch.column("shard").to_pylist(), batch.column("content").to_pylist(), strict=True):
                keys = unmix(Shard(content).fingerprints).view(np.int64)
                if len(keys):
                    rows.append((number, int(keys.min()), int(keys.max())))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["shard", "low", "high"])

        return step

    schema, where = "shard int, low bigint, high bigint", f"{path}/_directory"
    try:
        return spark.read.schema(schema).parquet(where)
    except AnalysisException:  # not there yet
        map_batches(shard_files(spark, path), make, schema).coalesce(1).write.mode("overwrite").parquet(where)
        return spark.read.schema(schema).parquet(where)


def shards_of(spark: SparkSession, path: str, keys: np.ndarray) -> list[int]:
    """The shards that can hold any of the sorted ``keys``."""
    ranges = directory(spark, path).toPandas()  # a row per shard
    first = np.searchsorted(keys, ranges["low"].to_numpy())
    return ranges["shard"][first < np.searchsorted(keys, ranges["high"].to_numpy(), "right")].tolist()


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The documents with the given keys: ``doc_id, ids`` (packed 16-bit integers).

    Only the shards whose range of keys holds one of them are opened.
    """
    wanted = np.array(sorted(set(keys)), np.int64)
    shards = shards_of(spark, path, wanted)
    if not shards:
        return spark.createDataFrame([], "doc_id bigint, ids binary")

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found: list[tuple[int, bytes]] = []
            for content in batch.column("content").to_pylist():
                shard = Shard(content)
                ends = np.sort(shard.first)
                for key, i in zip(wanted.tolist(), shard.find(wanted).tolist(), strict=True):
                    if i >= 0:
                        after = np.searchsorted(ends, i, "right")
                        stop = int(ends[after]) if after < len(ends) else shard.documents
                        found += [(key, shard.document(j).tobytes()) for j in range(i, stop)]
            columns = list(zip(*found, strict=True)) or [[], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary())], ["doc_id", "ids"])

        return step

    return map_batches(shard_files(spark, path, shards), make, "doc_id bigint, ids binary")
