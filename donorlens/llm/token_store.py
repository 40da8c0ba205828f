"""Token ids as raw files with constant-time access by document.

A store is a folder of shards in ascending order of document ids.  ``*.ids``
holds the shard's ids one after the other, as little-endian 16-bit numbers
where the vocabulary allows, else 32-bit.  ``*.index`` holds a minimal perfect
hash of the document ids: it maps each of n ids to its own slot below n, where
the place of its tokens and a fingerprint of the id are stored.  A lookup
reads two numbers and compares the fingerprint, whatever the size of the shard.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import file_system, id_column, mix, read_documents
from donorlens.llm.token_ids import encoder, tokenizer_path
from donorlens.session import fresh_folder

END_ID = 1
BUCKET_KEYS = 2
_TRIES = np.arange(64, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)

SHARD_SCHEMA = "shard int, name string, n_docs long, n_tokens long"
READ_SCHEMA = "shard int, doc_id long, local_start long, n_tokens long, ids_crc32 long"


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys: shifts per bucket, and slot of each key.

    Buckets with several keys, largest first, look for a shift that sends all
    of them to free slots; buckets with one key take the slots that are left.
    """
    hashes = mix(keys.astype(np.uint64))
    n = len(keys)
    buckets = (hashes % np.uint64(max(1, n // BUCKET_KEYS))).astype(np.int64)
    shifts = np.zeros(max(1, n // BUCKET_KEYS), np.int64)
    slots, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    sizes = np.diff(starts, append=n)
    for b in np.argsort(-sizes, kind="stable"):
        own = order[starts[b] : starts[b] + sizes[b]]
        if len(own) == 1:
            break
        shift = 0
        while True:
            tried = (mix(hashes[own] + (_TRIES[:, None] + np.uint64(shift)) * _STEP) % np.uint64(n)).astype(np.int64)
            sorted_slots = np.sort(tried, axis=1)
            good = ~taken[tried].any(axis=1) & (np.diff(sorted_slots, axis=1) > 0).all(axis=1)
            if good.any():
                k = int(good.argmax())
                break
            shift += len(_TRIES)
        shifts[buckets[own[0]]] = shift + k
        slots[own] = tried[k]
        taken[tried[k]] = True
    single = order[starts[sizes == 1]]
    free = np.flatnonzero(~taken)[: len(single)]
    slots[single] = free
    shifts[buckets[single]] = -free - 1
    return shifts, slots


def find_slots(keys: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key under a perfect hash of ``n`` keys."""
    hashes = mix(keys.astype(np.uint64))
    shift = shifts[(hashes % np.uint64(len(shifts))).astype(np.int64)]
    moved = mix(hashes + np.maximum(shift, 0).astype(np.uint64) * _STEP) % np.uint64(n)
    return np.where(shift < 0, -shift - 1, moved.astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ _STEP) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard of a store, opened for reading."""

    def __init__(self, path: str, name: str):
        files, folder = file_system(path)
        with files.open_input_stream(f"{folder}/{name}.index") as stream:
            with np.load(io.BytesIO(stream.read())) as arrays:
                self._arrays = {k: arrays[k] for k in arrays.files}
        self._payload = files.open_input_file(f"{folder}/{name}.ids")
        self.stored = self._arrays["stored"]
        self.has_id = self._arrays["has_id"]
        self.edges = self._arrays["edges"]
        self._type = self._arrays["sample"].dtype

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """The place in the shard of each document id, -1 where it has none."""
        n = len(self._arrays["rows"])
        if not n:
            return np.full(len(keys), -1)
        slots = find_slots(keys, self._arrays["shifts"], n)
        known = self._arrays["prints"][slots] == _fingerprints(keys)
        return np.where(known, self._arrays["rows"][slots], -1)

    def tokens(self, row: int) -> np.ndarray:
        """The ids of the document at a place, as 32-bit numbers."""
        width, (a, b) = self._type.itemsize, self.edges[row : row + 2].tolist()
        return np.frombuffer(self._payload.read_at((b - a) * width, a * width), self._type).astype("<u4")

    def close(self) -> None:
        self._payload.close()


def write_token_store(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document and write a new store at ``path``.

    Each task writes the files of one range of ids under names of its own, and
    the table of shards lists only the files of tasks that succeeded, so a
    repeated task leaves no mark.  A null text is stored as its end id alone.
    Rows without an id come first; they and further rows of a repeated id are
    stored but not found by key.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = "<u2" if encode.vocabulary_size <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        files, folder = file_system(path)
        ids, lengths, stream = [], [], None
        for batch in batches:
            stream = stream or files.open_output_stream(f"{folder}/{name}.ids")
            ids += batch["doc_id"].to_pylist()
            for text in batch["text"]:
                tokens = np.frombuffer(encode.encode(text.as_py()), "<u4").astype(kind)
                stream.write(tokens.tobytes() + end)
                lengths.append(len(tokens) + 1)
        if not stream:
            return
        stream.close()
        stored = np.array([i or 0 for i in ids], np.int64)
        has_id = np.array([i is not None for i in ids])
        keys, rows = np.unique(stored[has_id], return_index=True)
        shifts, slots = perfect_hash(keys)
        by_slot = np.argsort(slots)
        with files.open_output_stream(f"{folder}/{name}.index") as out:
            packed = io.BytesIO()
            np.savez(packed, shifts=shifts, prints=_fingerprints(keys)[by_slot],
                     rows=np.flatnonzero(has_id)[rows][by_slot], edges=np.cumsum([0, *lengths]),
                     stored=stored, has_id=has_id, sample=np.zeros(1, kind))
            out.write(packed.getvalue())
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "name": name, "n_docs": len(ids), "n_tokens": sum(lengths)}],
            pa.schema([("shard", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    files, folder = file_system(path)
    files.create_dir(folder)
    rows = docs.select(id_column(docs), "text").withColumn("_tie", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    ordered.select("doc_id", "text").mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found by key: place in the store, length and checksum of its ids.

    An index that misses a stored document, or leads to another, is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, name in zip(batch["shard"].to_pylist(), batch["name"].to_pylist(), strict=True):
                shard = Shard(path, name)
                # The index gives the place of every id; only rows it doesn't hold keep their own.
                found = np.arange(len(shard.stored))
                first = shard.has_id & np.append(True, (np.diff(shard.stored) != 0) | ~shard.has_id[:-1])[: len(found)]
                keys = shard.stored[first]
                places = shard.rows_of(keys)
                if (places < 0).any() or (shard.stored[places] != keys).any():
                    raise ValueError(f"the index of shard {name} does not lead to all of its documents")
                found[first] = places
                sums = [zlib.crc32(shard.tokens(row).tobytes()) for row in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(found), number, np.int32)),
                        pa.array(shard.stored, mask=~shard.has_id),
                        pa.array(shard.edges[found]),
                        pa.array(np.diff(shard.edges)[found]),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "doc_id", "local_start", "n_tokens", "ids_crc32"],
                )
                shard.close()

    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    # One row per shard, so the running total over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_first"))
    # A shard's row is tiny but its files are not: a fixed number keeps small partitions from being merged.
    spread = shards.select("shard", "name").repartitionByRange(max(1, shards.count()), "shard")
    rows = spread.mapInArrow(read, READ_SCHEMA)
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("_first") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as a token store and read back from its files."""
    path = fresh_folder(spark, "token-store")
    write_token_store(read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_store(spark, path)
