"""Token ids in binary files with constant-time access by document key.

One file holds the documents of one key range in ascending order:

    payload      ids of all documents, little-endian, 2 bytes each if the vocabulary allows, else 4
    ends         uint64 for each document: ids up to its end
    keys         int64 for each distinct key, in order; rows without a key stand before them
    bits         the levels of the minimal perfect hash
    entries      uint32 fingerprint, uint32 number of documents, uint64 first document, by hash value
    footer       JSON with the sections' places and types, its length (uint32), and MAGIC

The hash gives each of n keys its own number below n: a level maps the keys that
are left to twice as many bits, and keys that are alone on their bit get its
rank.  Reading a document takes one hash, one entry and one slice of the payload.
An unknown key is told from a known one by the stored fingerprint.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.encoding import text_encoder
from tabulon.llm.tables import record_batch, stored
from tabulon.sources.storage import run_path
from tabulon.sources.tables import read_table

MAGIC = b"TOKSHRD1"
END_ID = 0
ENTRY = np.dtype([("fingerprint", "<u4"), ("documents", "<u4"), ("first", "<u8")])


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key, another for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """What tells a stored key from an unknown one that hashes to its number."""
    return (mix(keys, -1) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, held as one array of bits for each level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        below = 0
        self.ranks = []  # of each byte's first bit
        for bits in levels:
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.ranks.append(below + np.concatenate([[0], counts[:-1]]))
            below += int(counts[-1])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 8 * (2 * len(keys) // 8 + 1)
            at = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; unknown keys get any number, or -1."""
        numbers, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (mix(keys[left], level) % np.uint64(8 * len(bits))).astype(np.int64)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            found = (byte >> bit) & 1 == 1
            before = np.bitwise_count(byte & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            numbers[left[found]] = (ranks[at >> 3] + before)[found]
            left = left[~found]
        return numbers


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]], dtype: str) -> dict:
    """Write documents (key, ids), which come in ascending order of keys, nulls first; return totals."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(place), recursive=True)
    width, total = np.dtype(dtype).itemsize, 0
    keys, firsts, ends = [], [], []
    with system.open_output_stream(place) as out:
        for key, ids in documents:
            if key is not None and (not keys or key != keys[-1]):
                keys.append(key)
                firsts.append(len(ends))
            total += len(ids) // width
            ends.append(total)
            out.write(ids)
        known = np.array(keys, np.int64)
        index = PerfectHash.build(known.view(np.uint64))
        entries = np.zeros(len(known), ENTRY)
        numbers = index(known.view(np.uint64))
        entries["fingerprint"][numbers] = fingerprint(known.view(np.uint64))
        entries["first"][numbers] = firsts
        entries["documents"][numbers] = np.diff([*firsts, len(ends)])
        sections, at = {}, total * width
        for name, data in (
            ("ends", np.array(ends, "<u8")), ("keys", known.astype("<i8")),
            *((f"bits{level}", bits) for level, bits in enumerate(index.levels)), ("entries", entries),
        ):
            out.write(data.tobytes())
            sections[name] = [at, len(data)]
            at += data.nbytes
        footer = json.dumps({"dtype": dtype, "levels": len(index.levels), "sections": sections}).encode()
        out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
    first_key, last_key = (keys[0], keys[-1]) if keys else (None, None)
    return {"first_key": first_key, "last_key": last_key, "documents": len(ends), "tokens": total}


class TokenFile:
    """Reads one file: ``get`` for the documents of a key, ``scan`` for all of them in order."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(tail[:4], "little")
        about = json.loads(self.file.read_at(length, size - 12 - length))
        self.dtype = np.dtype(about["dtype"])

        def section(name: str, dtype) -> np.ndarray:
            at, count = about["sections"][name]
            return np.frombuffer(self.file.read_at(count * np.dtype(dtype).itemsize, at), dtype)

        self.ends, self.keys, self.entries = section("ends", "<u8"), section("keys", "<i8"), section("entries", ENTRY)
        self.index = PerfectHash([section(f"bits{level}", np.uint8) for level in range(about["levels"])])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents for unknown keys."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.entries):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        numbers = self.index(keys)
        entries = self.entries[numbers]
        known = (numbers >= 0) & (entries["fingerprint"] == fingerprint(keys))
        return entries["first"].astype(np.int64), np.where(known, entries["documents"], 0).astype(np.int64)

    def ids(self, document: int) -> np.ndarray:
        """The ids of the document with this number in the file."""
        start = int(self.ends[document - 1]) if document else 0
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((int(self.ends[document]) - start) * width, start * width), self.dtype)

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key; an empty list if there is none."""
        (first,), (count,) = self.find(np.array([key]))
        return [self.ids(d) for d in range(first, first + count)]

    def scan(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, start in the file and ids of every document, each key looked up in the index."""
        first, count = self.find(self.keys)
        without_key = len(self.ends) - int(count.sum())
        owners = [(None, range(without_key))]
        owners += ((k, range(f, f + n)) for k, f, n in zip(self.keys.tolist(), first.tolist(), count.tolist()))
        for key, documents in owners:
            for document in documents:
                yield key, int(self.ends[document - 1]) if document else 0, self.ids(document)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, dtype: str | None = None
) -> DataFrame:
    """Encode all documents and write them to files in ``folder`` in ascending ``doc_id`` order.

    Ids are stored as ``dtype``, by default in 2 bytes if the vocabulary allows, else in 4.

    Returns the table of files: ``shard`` (its place in the order), ``path``,
    ``first_key`` and ``last_key`` (null if no document has a key), ``documents``
    and ``tokens``.  The file whose keys enclose a ``doc_id`` gives its ids through
    ``TokenFile(path).get(doc_id)``.  Every attempt of a task writes a file of its
    own name, and only those of the attempts that counted are in the table.
    """

    counts = ["first_key", "last_key", "documents", "tokens"]
    fields = [("shard", pa.int64()), ("path", pa.string()), *((name, pa.int64()) for name in counts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, dtype)
        end = np.array([end_id], encoder.dtype).tobytes()
        rows = (row for batch in batches for row in zip(*batch.columns))
        documents = ((key.as_py(), encoder.encode(text.as_py() or "") + end) for key, text in rows)
        first = next(documents, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tok"
        made = write_file(path, (d for part in ([first], documents) for d in part), encoder.dtype.str)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, **made}], pa.schema(fields))

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "shard long, path string, first_key long, last_key long, documents long, tokens long"
    return stored(in_order.mapInArrow(run, schema), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    # One row for each file: their running total is a short window.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(column.to_pylist() for column in batch.columns)):
                documents = TokenFile(path).scan()
                rows = [(key, before + start, len(ids), zlib.crc32(ids.astype("<u4"))) for key, start, ids in documents]
                long = pa.int64()
                yield record_batch(rows, doc_id=long, start=long, n_tokens=long, ids_crc32=long)

    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to a new folder of token files and read them back.

    Null and empty texts hold only the end id.  Rows that share a ``doc_id``
    stand next to each other, those without one before all others; each gives a
    row.  An empty table gives no files and no rows.  Further columns are not looked at.
    """
    folder = f"{run_path(docs.sparkSession, 'token_ids')}/files"
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id))


def token_ids_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents through token files, with the byte tokenizer of ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return stored_token_ids(read_table(spark, tables_dir, "documents"), path)
