"""Byte-pair encoding and decoding over a whole batch of words at once.

The distinct words of a batch lie in one array of symbols.  An index maps each
pair that has a merge rule to all its positions; the active ranks are taken in
ascending order, every occurrence of a pair is merged in one step, and the lists
of the pairs that arise beside it are extended.  A word's ids and decoded text
are then looked up for each of its occurrences.

Defined results: a null or empty text has no ids and decodes to an empty text.
The names of special tokens inside a text become their ids, as the tokenizers
library does it.  Documents are encoded whole, whatever their length; repeated
rows and repeated ids give repeated results.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epicurve.llm.chunks import PLAIN, REMEMBERED, WORD_PIECES, byte_letters, words
from epicurve.llm.common import kept_by_worker, map_batches, slices

WORD_END = "</w>"
NONE = -1


class PairIndex:
    """The merge rules of a vocabulary, applied to many words together."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.left = np.array([vocabulary[a] for a, _ in rules], np.int64)
        self.right = np.array([vocabulary[b] for _, b in rules], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in rules], np.int64)
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        # A merge whose product takes part in an earlier rule must be applied one at a time.
        first = np.full(max(vocabulary.values()) + 1, len(rules))
        np.minimum.at(first, self.left, np.arange(len(rules)))
        np.minimum.at(first, self.right, np.arange(len(rules)))
        self.one_by_one = first[self.made] < np.arange(len(rules))
        letters = byte_letters()
        self.inside = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + WORD_END] for c in letters], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's rule, or NONE."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], NONE)

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece (none of them empty)."""
        coded = [p.encode() for p in pieces]
        sizes = np.array([len(c) for c in coded])
        ends = np.cumsum(sizes)
        letters = np.frombuffer(b"".join(coded), np.uint8)
        n = len(letters)
        # Position n is a symbol that no rule knows; it closes every word on both sides.
        symbols = np.append(self.inside[letters], NONE)
        symbols[ends - 1] = self.last[letters[ends - 1]]
        word = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = n
        before[ends - sizes] = n

        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def extend(positions: np.ndarray) -> None:
            """Enter the pairs that begin at these positions."""
            rank = self.ranks(symbols[positions], symbols[after[positions]])
            known = rank != NONE
            rank, positions = rank[known], positions[known]
            if not len(rank):
                return
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                rank, positions = rank[order], positions[order]
                cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                groups = zip(rank[np.append(0, cuts)].tolist(), np.split(positions, cuts), strict=True)
            else:
                groups = [(int(rank[0]), positions)]
            for r, group in groups:
                if r in where:
                    where[r].append(group)
                else:
                    where[r] = [group]
                    heapq.heappush(active, r)

        extend(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            found = where.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if not len(at):
                continue
            at = np.unique(at)
            if self.one_by_one[rank]:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                if not first.all():
                    where[rank] = [at[~first]]
                    heapq.heappush(active, rank)
                at = at[first]
            elif left == right and len(at) > 1:  # of overlapping pairs, every second one from the left
                runs = np.append(True, after[at[:-1]] != at[1:])
                starts = np.maximum.accumulate(np.where(runs, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - starts) % 2 == 0]
            gone = after[at]
            then = after[gone]
            symbols[at], symbols[gone] = self.made[rank], NONE
            after[at] = then
            before[then] = at
            extend(np.concatenate([before[at], at]))
        left = np.flatnonzero(symbols[:n] != NONE)
        return np.split(symbols[left].astype("<u4"), np.searchsorted(left, ends[:-1]))


class Batched:
    """Encodings by string, filled many at a time."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = REMEMBERED // 2):
        self.encode, self.most, self.known = encode, most, {}

    def learn(self, texts: list[list[str]]) -> dict:
        """A dictionary that holds every string of ``texts``."""
        if len(self.known) > self.most:
            self.known = {}
        known = self.known
        new = list({w for text in texts for w in text if w not in known})
        if new:
            known.update(zip(new, self.encode(new), strict=True))
        return known


class Codec:
    """Encode and decode texts with a word-level BPE definition (its JSON text)."""

    def __init__(self, definition: str):
        import regex

        parts = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.other = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        vocabulary = parts["model"]["vocab"]
        self.token = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.index = PairIndex(vocabulary, parts["model"]["merges"])
        self.pieces = Batched(self._merge)
        self.words = Batched(self._encode)

    def _merge(self, pieces: list[str]) -> list[tuple[bytes, str]]:
        return [(ids.tobytes(), self.decode(ids)) for ids in self.index.encode(pieces)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with these ids, joined by blanks; unknown ids are left out."""
        return " ".join([self.token[i] for i in ids.tolist() if i in self.token])

    def _cut(self, word: str) -> list[str]:
        """The pieces of a word; special tokens stay whole."""
        if PLAIN.fullmatch(word) and "<|" not in word:
            return WORD_PIECES.findall(word.lower())
        out = []
        for part in self.split.split(word) if self.split else [word]:
            if part in self.special:
                out.append(part)
            elif part:
                folded = "".join([c.lower() for c in unicodedata.normalize("NFC", part)])
                out += self.other.findall(folded)
        return out

    def _encode(self, new: list[str]) -> list[tuple[bytes, str]]:
        cut = [self._cut(w) for w in new]
        known = self.pieces.learn([[p for p in c if p not in self.special] for c in cut])
        own = {s: (np.array([i], "<u4").tobytes(), s) for s, i in self.special.items()}
        out = []
        for pieces in cut:
            found = [own.get(p) or known[p] for p in pieces]
            out.append((b"".join([f[0] for f in found]), " ".join([f[1] for f in found])))
        return out

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids (little-endian, 32 bits) and the decoded text of each text."""
        split = [words(t) for t in texts]
        known = self.words.learn(split)
        ids, decoded = [], []
        for text in split:
            found = [known[w] for w in text]
            ids.append(b"".join([f[0] for f in found]))
            decoded.append(" ".join([f[1] for f in found if f[1]]))
        return ids, decoded


def encode_documents(docs: DataFrame, definition: str, whole: bool = True) -> DataFrame:
    """Encode and decode the text of every document.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, and with ``whole``
    also the ids (``ids``, packed little-endian 32-bit integers) and the
    decoded text (``decoded``).
    """

    def make():
        codec = kept_by_worker(f"bpe {hash(definition)}", lambda: Codec(definition))

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            columns: list[list] = [[], [], []]
            kept: list[list] = [[], []]
            for a, b in slices(texts, 4_000_000):
                ids, decoded = codec(texts[a:b])
                columns[0] += [len(i) // 4 for i in ids]
                columns[1] += [hashlib.sha256(i).hexdigest() for i in ids]
                columns[2] += [hashlib.sha256(d.encode()).hexdigest() for d in decoded]
                if whole:
                    kept[0] += ids
                    kept[1] += decoded
            arrays = [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if whole:
                arrays += [pa.array(kept[0], pa.binary()), pa.array(kept[1], pa.string())]
                names += ["ids", "decoded"]
            return pa.RecordBatch.from_arrays(arrays, names)

        return step

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), make, schema + ", ids binary, decoded string" * whole)
