"""Finding equal fingerprints across all documents without collecting their groups.

Every map task sorts its own fingerprints first.  What it can decide alone it
decides; of each fingerprint it sends on only what others may still need.  So a
passage in a third of all documents costs each task one entry, not one per
copy.  Entries travel as packed arrays, cut by fingerprint range; a range's task
reads them as a stream and keeps one document's entries per fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RANGES_PER_PARTITION = 4
BLOCK_ENTRIES = 1_000_000
PACKED = "slot int, entries binary"
PLACES = "doc_id long, at int"

# Fingerprint, document, place in the document, and whether the place is already reported.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Rule = Callable[[Entries], tuple[np.ndarray, np.ndarray]]


def _group_starts(prints: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))


def all_repeated(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Report every place whose fingerprint occurs again; keep one entry of each."""
    prints, _, _, done = entries
    starts = _group_starts(prints)
    sizes = np.diff(starts, append=len(prints))
    report = np.repeat(sizes > 1, sizes) & ~done
    done[starts] |= sizes > 1
    keep = np.zeros(len(prints), bool)
    keep[starts] = True
    return report, keep


def later_documents(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Report places whose fingerprint also occurs in a document with a smaller id; keep the others."""
    prints, docs, _, _ = entries
    starts = _group_starts(prints)
    later = docs != np.repeat(docs[starts], np.diff(starts, append=len(prints)))
    return later, ~later


def _settle(entries: Entries, rule: Rule) -> tuple[Entries, Entries]:
    """Sort the entries and split them into reported ones and ones to keep."""
    order = np.lexsort((entries[1], entries[0]))
    entries = tuple(a[order] for a in entries)
    report, keep = rule(entries)
    return tuple(a[report] for a in entries), tuple(a[keep] for a in entries)


def _pack(entries: Entries) -> bytes:
    """Byte planes of similar values lie together, so shuffle compression removes the empty ones."""
    prints, docs, places, done = entries
    base = int(docs.min())
    gaps = (docs - base).astype(np.uint64)
    wide = [(gaps >> np.uint64(s)).astype(np.uint16).tobytes() for s in (0, 16, 32, 48)]
    spots = [(places.astype(np.uint32) >> np.uint32(s)).astype(np.uint16).tobytes() for s in (0, 16)]
    return b"".join([np.array([len(prints), base], np.int64).tobytes(), prints.tobytes(), *wide, *spots, done.tobytes()])


def _unpack(data: bytes) -> Entries:
    n, base = np.frombuffer(data, np.int64, 2).tolist()
    prints = np.frombuffer(data, np.uint64, n, 16)
    plane = lambda k: np.frombuffer(data, np.uint16, n, 16 + 8 * n + 2 * n * k)
    gaps = sum(plane(k).astype(np.uint64) << np.uint64(16 * k) for k in range(4))
    places = plane(4).astype(np.int64) | (plane(5).astype(np.int64) << 16)
    return prints, gaps.astype(np.int64) + base, places, np.frombuffer(data, bool, n, 16 + 20 * n)


def _joined(parts: list[Entries]) -> Entries:
    return tuple(np.concatenate(arrays) for arrays in zip(*parts, strict=True))


def packed_blocks(found: Iterator[tuple[np.ndarray, int, np.ndarray]], rule: Rule, ranges: int) -> Iterator[pa.RecordBatch]:
    """Pack (fingerprints, document id, places) of many documents for ``reported_places``."""
    held, size, turn = [], 0, 0

    def flush() -> pa.RecordBatch:
        nonlocal turn
        reported, kept = _settle(_joined(held), rule)
        slots, blobs = [], []
        for a in range(0, len(reported[0]), BLOCK_ENTRIES // 16):
            # Negative slots need no comparison, so they are dealt out evenly.
            turn += 1
            slots.append(-1 - (int(reported[0][a]) + turn) % ranges)
            blobs.append(_pack(tuple(x[a : a + BLOCK_ENTRIES // 16] for x in reported)))
        width = (1 << 64) // ranges + 1
        edges = np.searchsorted(kept[0], np.array([k * width for k in range(ranges)], np.uint64))
        for k, (a, b) in enumerate(zip(edges, [*edges[1:], len(kept[0])], strict=True)):
            if b > a:
                slots.append(k)
                blobs.append(_pack(tuple(x[a:b] for x in kept)))
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(blobs, pa.binary())], names=["slot", "entries"])

    for prints, doc_id, places in found:
        if len(prints):
            n = len(prints)
            held.append((prints, np.full(n, doc_id, np.int64), places.astype(np.int64), np.zeros(n, bool)))
            size += n
        if size >= BLOCK_ENTRIES:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def range_count(df: DataFrame) -> int:
    """Fingerprint ranges for a job: a few per shuffle partition, so they shrink as partitions are added."""
    return RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def reported_places(packed: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id`` and ``at`` of every place that ``rule`` reports over all packed blocks."""

    def places(entries: Entries) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(entries[1]), pa.array(entries[2].astype(np.int32))], names=["doc_id", "at"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, fresh, known = None, [], 0, 0
        for batch in batches:
            for slot, blob in zip(batch["slot"].to_pylist(), batch["entries"], strict=True):
                entries = _unpack(blob.as_py())
                if slot < 0:
                    yield places(entries)
                    continue
                if slot != current or fresh > max(BLOCK_ENTRIES, known):
                    if held:
                        reported, kept = _settle(_joined(held), rule)
                        yield places(reported)
                        held, known = ([kept], len(kept[0])) if slot == current else ([], 0)
                    current, fresh = slot, 0
                held.append(entries)
                fresh += len(entries[0])
        if held:
            yield places(_settle(_joined(held), rule)[0])

    return packed.repartition("slot").sortWithinPartitions("slot").mapInArrow(compare, PLACES)
