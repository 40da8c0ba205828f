"""Near copies by SimHash: documents whose 64-bit fingerprints differ in two bits at most.

A fingerprint is cut into a ring of three segments.  If two fingerprints differ in at most two
bits, then some segment starts a chain that keeps to its share of the budget all the way: no
difference in the first segment, at most one in the first two, two in all three.  So
fingerprints meet in groups that share one segment, and within a group the chain's second link
discards most pairs before all bits are compared.

A group too large for one search is dealt out anew by a longer chain: its members meet only
those whose second segment also agrees but for one bit.  Of the pairs within a group only
enough links are kept to join it, at most one per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import id_column, read_documents, text_bytes, written
from donorlens.llm.graph import connected_components

SHINGLE = 3
MOST_BITS = 2
SEED = 42
# First bit and width of each segment of the ring.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Fingerprints that share one segment and are searched in one group; larger groups are dealt out anew.
GROUP_MOST = 4096
HEADS = 256
PIECE = 1 << 16

FOUND = "a long, b long, start int"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's 3-word shingles, A-Z in lower case, as an unsigned number.

    A bit is set if more than half of all shingle hashes have it, repeats counted.  A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(SHINGLE, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), PIECE):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans[at : at + PIECE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``node``, the fingerprint as a signed long, for every row."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t) for t in text_bytes(batch["text"])], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], names=["doc_id", "node"])

    return docs.select(id_column(docs), "text").mapInArrow(draw, "doc_id long, node long")


def _mask(segment: int) -> np.uint64:
    first, width = SEGMENTS[segment % len(SEGMENTS)]
    return np.uint64(((1 << width) - 1) << first)


def _close(left: np.ndarray, right: np.ndarray, start: int) -> np.ndarray:
    """Which pairs of fingerprints link, given that they share segment ``start``."""
    apart = left ^ right
    near = np.bitwise_count(apart & _mask(start + 1)) <= 1
    near[near] = np.bitwise_count(apart[near]) <= MOST_BITS
    return near


def joining_links(prints: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what belongs together among distinct fingerprints of one group.

    Each step compares a few fingerprints just reached with all those not reached yet, so
    memory is bounded and every fingerprint is linked at most once.
    """
    left, a, b = prints, [prints[:0]], [prints[:0]]
    while len(left):
        heads, left = left[:1], left[1:]
        while len(heads) and len(left):
            now, heads = heads[:HEADS], heads[HEADS:]
            near = _close(*np.broadcast_arrays(now[:, None], left), start)
            hit = near.any(axis=0)
            if hit.any():
                a.append(left[hit])
                b.append(now[near[:, hit].argmax(axis=0)])
                heads, left = np.concatenate([heads, left[hit]]), left[~hit]
    return np.concatenate(a), np.concatenate(b)


def _search(start_of: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links within each run of equal (start, key)."""
    cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (start_of[1:] != start_of[:-1])) + 1
    firsts = np.concatenate(([0], cuts))
    sizes = np.diff(firsts, append=len(keys))
    a, b = [prints[:0]], [prints[:0]]
    # Most groups hold two fingerprints: compare all of these at once.
    pairs = firsts[sizes == 2]
    for start in range(len(SEGMENTS)):
        at = pairs[start_of[pairs] == start]
        near = _close(prints[at], prints[at + 1], start)
        a.append(prints[at][near])
        b.append(prints[at + 1][near])
    for first, size in zip(firsts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        found = joining_links(np.unique(prints[first : first + size]), int(start_of[first]))
        a.append(found[0])
        b.append(found[1])
    a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32())], names=["a", "b", "start"])


def _searched(placed: DataFrame, most: int | None) -> DataFrame:
    """Links ``a``-``b`` within each (start, key); members of a group beyond ``most`` come
    back as ``a`` with their ``start`` and no ``b``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        refused = None

        def columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
            start, key, node = (table[name].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch)
                                else table[name].to_numpy() for name in ("start", "key", "node"))
            return start, key, node.view(np.uint64)

        def refuse(node: np.ndarray, start: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), pa.nulls(len(node), pa.int64()), pa.array(np.full(len(node), start, np.int32))],
                names=["a", "b", "start"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            start, key, node = columns(batch)
            if refused is not None:  # the rest of a group that is too large
                more = int(np.argmin(np.append((start == refused[0]) & (key == refused[1]), False)))
                if more:
                    yield refuse(node[:more], refused[0])
                if more == batch.num_rows:
                    continue
                batch, refused = batch.slice(more), None
            held.append(batch)
            start, key, node = columns(pa.Table.from_batches(held))
            last = (int(start[-1]), int(key[-1]))
            # The last group may go on in the next batch.
            cut = int(np.flatnonzero(np.append(True, (start != last[0]) | (key != last[1])))[-1])
            if cut:
                yield from settle(start[:cut], key[:cut], node[:cut], refuse)
            if most is not None and len(node) - cut > most:
                yield refuse(node[cut:], last[0])
                held, refused = [], last
            elif cut:
                held = pa.Table.from_batches(held).slice(cut).combine_chunks().to_batches()
        if held:
            yield from settle(*columns(pa.Table.from_batches(held)), refuse)

    def settle(start, key, node, refuse) -> Iterator[pa.RecordBatch]:
        if most is not None:
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (start[1:] != start[:-1])) + 1
            firsts = np.concatenate(([0], cuts))
            sizes = np.diff(firsts, append=len(key))
            for first, size in zip(firsts[sizes > most].tolist(), sizes[sizes > most].tolist(), strict=True):
                yield refuse(node[first : first + size], int(start[first]))
            keep = np.repeat(sizes <= most, sizes)
            start, key, node = start[keep], key[keep], node[keep]
        if len(node):
            yield _search(start, key, node)

    rows = placed.select("start", "key", "node").repartition("start", "key")
    return rows.sortWithinPartitions("start", "key").mapInArrow(search, FOUND)


def _segment(segment: int):
    first, width = SEGMENTS[segment % len(SEGMENTS)]
    return F.shiftrightunsigned("node", first).bitwiseAND(F.lit((1 << width) - 1))


def _first_keys(nodes: DataFrame) -> DataFrame:
    places = [F.struct(F.lit(s).alias("start"), _segment(s).alias("key")) for s in range(len(SEGMENTS))]
    return nodes.select("node", F.inline(F.array(*places)))


def _longer_keys(refused: DataFrame) -> DataFrame:
    """Members of large groups by their first two segments.

    Each comes under its own second segment, and under that with one of its set bits
    cleared: of two that differ in one bit, one then meets the other's own.
    """
    placed = None
    for s in range(len(SEGMENTS)):
        second, width = _segment(s + 1), SEGMENTS[(s + 1) % len(SEGMENTS)][1]
        bits = F.filter(F.array(*[F.lit(1 << i).cast("long") for i in range(width)]), lambda b: second.bitwiseAND(b) != 0)
        values = F.array_append(F.transform(bits, lambda b: second - b), second)
        key = (F.shiftleft(_segment(s), 32) + F.col("value")).alias("key")
        part = refused.where(F.col("start") == s).select("node", "start", F.explode(values).alias("value")).select("node", "start", key)
        placed = part if placed is None else placed.unionByName(part)
    return placed


def near_fingerprints(nodes: DataFrame, group_most: int = GROUP_MOST) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints ``node``, enough to join all that belong together."""
    found = written(_searched(_first_keys(nodes), group_most), "simhash-links")
    refused = found.where("b is null").select(F.col("a").alias("node"), "start")
    links = found.where("b is not null").select("a", "b")
    # Here a group can't hold more values than the last segment and one more bit allow.
    further = _searched(_longer_keys(refused), None)
    return links.unionByName(further.select("a", "b"))


def similar_documents(docs: DataFrame, group_most: int = GROUP_MOST) -> DataFrame:
    """Each document's fingerprint and the component of its links.

    Documents link when their fingerprints differ in at most two bits; ``fingerprint`` is
    16 hexadecimal digits.  ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included.  Texts that are null, empty or without words share the
    fingerprint zero and link like others.  Rows that repeat an id, or have none, are documents
    like others; a component of rows without ids has none.
    """
    drawn = written(fingerprints(docs), "fingerprints")
    nodes = written(drawn.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    joined = connected_components(near_fingerprints(nodes.select("node"), group_most))
    labelled = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("node", "component_id")
    return drawn.join(labels, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with fingerprint and component."""
    return similar_documents(read_documents(spark, tables_dir))
