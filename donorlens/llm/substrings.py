"""Removing passages that an earlier document already holds.

Comparing every window of a corpus would mean shuffling one fingerprint per
word.  Instead, short runs of words are fingerprinted only at the positions of a
difference cover: a set of remainders of which, for any two positions, some
common shift lands in the set for both.  Two copies of a whole window therefore
always share a fingerprinted run, wherever they begin.  Only windows around a run
that occurs again are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.llm.common import read_documents, window_hashes, word_hashes
from donorlens.llm.exchange import PACKED, all_repeated, later_documents, packed_blocks, range_count, reported_places

WINDOW = 13
# Difference covers by period: every remainder is a difference of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
NO_ID = (1 << 63) - 1

COUNTS = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def cover_for(window: int) -> tuple[int, int]:
    """Period of the cover and length of the runs for a window: together they fit into it."""
    period = max(p for p in COVERS if 2 * p <= window + 1)
    return period, window - period + 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
        yield doc_id, text.as_py() or b""


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Places of the runs at cover positions that occur more than once in the corpus."""
    period, length = cover_for(window)
    ranges = range_count(docs)

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        for doc_id, text in _texts(batch):
            hashes = window_hashes(word_hashes(text), length)
            steps = np.arange(0, len(hashes), period)
            at = (steps[:, None] + COVERS[period]).ravel()
            at = at[at < len(hashes)]
            yield hashes[at], doc_id, at

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_blocks((run for batch in batches for run in runs(batch)), all_repeated, ranges)

    return reported_places(docs.mapInArrow(pack, PACKED), all_repeated)


def later_windows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Places of the windows that also start in a document with a smaller id."""
    period, _ = cover_for(window)
    ranges = range_count(docs)

    def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        for (doc_id, text), places in zip(_texts(batch), batch["places"], strict=True):
            hashes = window_hashes(word_hashes(text), window)
            near = np.zeros(len(hashes) + period, bool)
            at = places.values.to_numpy()
            for shift in range(period):
                moved = at - shift
                near[moved[(moved >= 0) & (moved < len(near))]] = True
            at = np.flatnonzero(near[: len(hashes)])
            yield hashes[at], doc_id, at

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_blocks((w for batch in batches for w in windows(batch)), later_documents, ranges)

    places = runs.groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    return reported_places(docs.join(places, "doc_id").mapInArrow(pack, PACKED), later_documents)


def _cut(docs: DataFrame, window: int, with_rows: bool) -> DataFrame:
    """Counts and checksum per document row; with ``with_rows`` also the kept text
    and the row's other columns as ``row``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    others = F.struct(*[c for c in docs.columns if c != "text"]) if with_rows else F.lit(None).cast("int")
    whole = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", others.alias("row"))
    # Both joins take the same columns, so Spark shuffles the texts once and reads them twice.
    removed = later_windows(whole, repeated_runs(whole.select("doc_id", "text"), window), window)
    starts = removed.groupBy("doc_id").agg(F.collect_list("at").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "row"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for (doc_id, text), places, original in zip(_texts(batch), batch["places"], batch["text"], strict=True):
                words, gone, kept_text = text.split(), 0, None
                n = len(words)
                if places.is_valid:
                    # Rows of one id may differ in length; a place counts where the window fits.
                    at = places.values.to_numpy()
                    at = at[at + window <= n]
                    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
                    keep = np.cumsum(edges)[:n] == 0
                    gone = n - int(keep.sum())
                    words = compress(words, keep.tolist())
                if with_rows:
                    kept_text = _kept(text, keep) if gone else original.as_py()
                digest = hashlib.sha256(b" ".join(words)).hexdigest()
                rows.append((None if doc_id == NO_ID else doc_id, n, gone, digest, kept_text))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, batch["row"]], names=names)

    schema = StructType.fromDDL(COUNTS).add("row", whole.schema["row"].dataType)
    return whole.join(starts, "doc_id", "left").select("doc_id", "text", "row", "places").mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count the words that lie in a window of ``window`` words which also starts in a
    document with a smaller id, and give the SHA-256 of the words that are left,
    joined by spaces; one row per document row.

    A null or empty text has no words.  Rows without an id count as last.
    Rows of one id are judged as one document: they never cut each other, and
    what is cut from one is cut at the same places of the others.  Windows
    are judged on the input, by 64-bit fingerprints.  No rows give no rows.
    """
    return _cut(docs, window, with_rows=False).drop("kept_text", "row")


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those words in ``text``, all other columns unchanged.

    Kept words keep the white space that follows them.  Documents of which no
    word is left are dropped, unless they had none before.
    """
    left = _cut(docs, window, with_rows=True).where("n_removed = 0 or n_removed < n_words")
    return left.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _kept(text: bytes, keep: np.ndarray) -> str:
    """The kept words, each with the white space that follows it."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = ~space & np.concatenate(([True], space[:-1]))
    word = np.cumsum(starts) - 1
    return data[np.concatenate(([True], keep))[word + 1]].tobytes().decode()


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier document holds."""
    return remove_repeats(read_documents(spark, tables_dir))
