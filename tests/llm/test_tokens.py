"""Token files, byte-pair encoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from epicurve.llm import bpe, packing, token_store
from epicurve.llm.common import tokenizer_file
from tests.llm.rows import ODD, sentence, table

#: Made-up texts with runs of white space, special tokens and repeated letters.
TEXTS = [*ODD, "  a  b\n\n c ", "a \n b", "a ", "x\x1cy", "<|endoftext|> hi<|endoftext|>", "don't STOP, it's 12345!!! ----", "aaaaaaa hahahaha", "Σ ΑΣ İ ﬁ é́", *[sentence(i) for i in range(2, 30)]]


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_level():
    return tokenizer_file("word_bpe_49k.json")


def ids_of(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_the_library_ids_in_order(spark, byte_level):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    token_store.write_store(table(spark, TEXTS), path, byte_level, shards=3)
    found = token_store.read_store(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*ids_of(byte_level, text), 0]
        assert np.frombuffer(row.ids, "<u2").tolist() == ids
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = {r.doc_id: r.ids for r in token_store.fetch(spark, path, [3, 20, 999]).collect()}
    assert some == {i: found[i].ids for i in (3, 20)}
    # One key opens one shard.
    assert [len(token_store.shards_of(spark, path, np.array([key]))) for key in (0, 3, 20, 999, -5)] == [1, 1, 1, 0, 0]


def test_token_files_keep_null_and_repeated_ids(spark, byte_level):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    docs = table(spark, ["a", "b", "c", "d", "e"], ids=[7, None, 7, None, 3])
    token_store.write_store(docs, path, byte_level, shards=1)
    assert sorted(str(r.doc_id) for r in token_store.read_store(spark, path).collect()) == ["3", "7", "7", "None", "None"]
    assert token_store.fetch(spark, path, [7]).count() == 2
    token_store.write_store(docs.limit(0), path, byte_level)
    assert token_store.read_store(spark, path).count() == 0


def test_minimal_perfect_hash_fills_every_place():
    for n in (1, 2, 5, 1000):
        marks = token_store.mix(np.arange(n) * 977 - 50)
        assert (token_store.unmix(marks) == np.arange(n) * 977 - 50).all()
        pilots = token_store.minimal_perfect_hash(marks)
        bucket = ((marks >> np.uint64(32)) % np.uint64(len(pilots))).astype(int)
        assert sorted(token_store.places(marks, pilots[bucket], n)) == list(range(n))


def test_pair_index_encodes_and_decodes_like_the_library(spark, word_level):
    library = Tokenizer.from_str(word_level)
    found = {r.doc_id: r for r in bpe.encode_documents(table(spark, TEXTS), word_level).collect()}
    for i, text in enumerate(TEXTS):
        ids = ids_of(word_level, text)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_packing_places_every_id_once(spark, word_level):
    pieces = packing.pack(packing.token_pieces(table(spark, TEXTS), word_level, end_id=2, size=64), size=64, group=20).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*ids_of(word_level, text), 2], "<u4"), 0
        for start, length, crc, total in sorted(parts[i]):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(ids[at : at + length].tobytes()))
            at += length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    empty = packing.token_pieces(table(spark, ["a"]).limit(0), word_level, end_id=2)
    assert packing.pack(empty).count() == 0


def test_first_fit_decreasing_by_hand():
    bins, offsets = packing.first_fit_decreasing(np.array([5, 6, 4, 3, 2]), 10)
    assert bins.tolist() == [1, 0, 0, 1, 1]
    assert offsets.tolist() == [0, 0, 6, 5, 8]
