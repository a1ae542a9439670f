"""Token files give back what was written, by scan and by key."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulon.llm import token_files as tf


def test_round_trip_of_odd_documents(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = sorted(tf.stored_token_ids(odd_documents, path).collect(), key=lambda row: row.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    documents = sorted(odd_documents.collect(), key=lambda d: (d.doc_id is not None, d.doc_id))
    assert len(rows) == len(documents)
    for row, document in zip(rows, documents):
        ids = np.array(tokenizer.encode(document.text or "", add_special_tokens=False).ids + [tf.END_ID], "<u4")
        assert tuple(row) == (document.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_document_by_its_key(odd_documents, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    files = tf.write_token_files(odd_documents, path, f"{scratch}/files").collect()
    tokenizer = Tokenizer.from_file(path)
    for document in odd_documents.where("doc_id IS NOT NULL").collect():
        (file,) = [f for f in files if f.first_key is not None and f.first_key <= document.doc_id <= f.last_key]
        ids = tokenizer.encode(document.text or "", add_special_tokens=False).ids + [tf.END_ID]
        assert ids in [found.tolist() for found in tf.TokenFile(file.path).get(document.doc_id)]


def test_no_documents(no_documents, tokenizer_dir):
    assert tf.stored_token_ids(no_documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_access_by_key(scratch):
    documents = [(None, b"\1\0"), (-5, b"\2\0\3\0"), (7, b""), (7, b"\4\0"), (2**60, b"\5\0")]
    tf.write_file(f"{scratch}/a.tok", iter(documents), "<u2")
    file = tf.TokenFile(f"{scratch}/a.tok")
    found = {key: [ids.tolist() for ids in file.get(key)] for key in (-5, 7, 2**60, 8)}
    assert found == {-5: [[2, 3]], 7: [[], [4]], 2**60: [[5]], 8: []}
    assert [(key, start, ids.tolist()) for key, start, ids in file.scan()][:2] == [(None, 0, [1]), (-5, 1, [2, 3])]


def test_file_of_another_kind(scratch):
    with open(f"{scratch}/b.tok", "wb") as file:
        file.write(b"something else entirely")
    with pytest.raises(ValueError):
        tf.TokenFile(f"{scratch}/b.tok")


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
    assert sorted(tf.PerfectHash.build(keys)(keys).tolist()) == list(range(len(keys)))


def test_vocabulary_beyond_two_bytes(spark, tokenizer_dir, scratch):
    """A tokenizer with 70,000 more tokens, made up for the test: ids take 4 bytes and come back whole."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.add_tokens([f"<{i}>" for i in range(70_000)])
    path = f"{scratch}/large.json"
    tokenizer.save(path)
    text = "first <1> then <69999>"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (file,) = tf.write_token_files(docs, path, f"{scratch}/large").collect()
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert max(ids) > 1 << 16
    assert [found.tolist() for found in tf.TokenFile(file.path).get(1)] == [ids + [tf.END_ID]]
