"""Linking documents whose sets of word runs overlap by at least 80%.

Each document's 5-word shingles are hashed into groups; the number in each group
makes the document a point.  Two documents cannot share more shingles than the
sum of the smaller counts over all groups.  A tree of bounding boxes over the
points uses that bound to discard whole boxes of documents at a time, and only
the documents that survive are compared shingle by shingle.

Points meet in cells: each document lies in 40 of them, named by the smallest
values of four hash functions over its shingles.  Two documents with 80%
overlap miss each other in all 40 with a chance below one in a billion.  Copies
of one text would fill a cell with pairs, so all are first linked to one hub per
cell; only documents still apart after that are looked up in the tree.  Large
cells are searched in blocks of bounded size, and a block returns only links that
join what was apart, fewer than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import id_column, mix, read_documents, text_bytes, window_hashes, word_hashes, written
from donorlens.llm.graph import connected_components

SHINGLE = 5
PERCENT = 80
GROUPS = 256
CELLS = 40
CELL_HASHES = 4
# Documents in one tree and their shingles in all; larger cells are searched in blocks.
TREE_POINTS = 2000
SHINGLES_PER_POINT = 500
FAN = 8

SKETCH = "doc_id long, n_shingles long, node long, cells array<long>"
_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, (2, CELLS * CELL_HASHES, 1), dtype=np.uint32) | np.uint32(1)
_FOLD = np.random.default_rng(12).integers(1, 1 << 63, (1, CELL_HASHES), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the 5-word runs of a text, A-Z in lower case; a
    shorter text is one run."""
    words = word_hashes(text or b"", lower=True)
    return np.unique(window_hashes(words, min(SHINGLE, len(words)) or 1))


def _node(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of the whole set."""
    return int(mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64))


def _cells(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(CELLS * CELL_HASHES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 4096):
        part = (values[start : start + 4096] ^ _FACTORS[0]) * _FACTORS[1]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    rows = lowest.reshape(CELLS, CELL_HASHES).astype(np.uint64)
    return mix((rows * _FOLD).sum(axis=1, dtype=np.uint64) + np.arange(CELLS, dtype=np.uint64)).astype(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document row: set size, set fingerprint and cells."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, cells = [], [], []
            for text in text_bytes(batch["text"]):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                cells.append(_cells(shingles) if len(shingles) else np.empty(0, np.int64))
            offsets = np.cumsum([0, *map(len, cells)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, np.concatenate([*cells, np.empty(0, np.int64)])),
                ],
                names=["doc_id", "n_shingles", "node", "cells"],
            )

    return docs.select(id_column(docs), "text").mapInArrow(sketch, SKETCH)


def node_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its shingle hashes for every wanted ``node``, whose text is that of
    ``doc_id`` or, where that is null, of some document without an id."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in text_bytes(batch["text"])]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([*sets, np.empty(0, np.uint64)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                names=["node", "shingles"],
            )

    schema = "node long, shingles array<long>"
    texts = docs.select(id_column(docs), "text")
    found = texts.join(wanted.select("doc_id"), "doc_id", "left_semi").select("text").mapInArrow(shingles, schema)
    nameless = wanted.where("doc_id is null").select("node")
    if nameless.isEmpty():
        return found
    others = texts.where("doc_id is null").select("text").mapInArrow(shingles, schema)
    return found.unionByName(others.join(nameless, "node", "left_semi").dropDuplicates(["node"]))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes that really share 80% of their shingles."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = F.size("left") + F.size("right") - F.col("shared")
    compared = pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
    return compared.where(100 * F.col("shared") >= PERCENT * both).select("a", "b")


class CountTree:
    """Points in boxes of a few, these in larger boxes and so on.

    A box holds the largest count per group and the smallest set size of what lies in it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((counts[:, 0], sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN:
            boxes, least = self.levels[-1]
            cuts = np.arange(0, len(boxes), FAN)
            self.levels.append((np.maximum.reduceat(boxes, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, counts: np.ndarray, size: int) -> np.ndarray:
        """The points whose set may share 80% with one of these counts."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[depth]
            shared = np.minimum(boxes[at], counts).sum(axis=1)
            at = at[(100 + PERCENT) * shared >= PERCENT * (least[at] + size)]
            if depth:
                at = (at[:, None] * FAN + np.arange(FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def joining_links(sizes: np.ndarray, shingles: np.ndarray, components: np.ndarray, point: np.ndarray,
                  asks: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different components, just enough to join all that belong together.

    ``shingles`` holds all sets one after another.  Those that ask are compared with those in the tree.
    """
    starts = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(sizes)) * GROUPS, sizes) + (shingles.view(np.uint64) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.bincount(group, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
    points = np.flatnonzero(point)
    tree = CountTree(counts[points], sizes[points])
    distinct, numbers = np.unique(shingles, return_inverse=True)
    mine = np.zeros(len(distinct), np.int32)
    joined, links = np.unique(components, return_inverse=True)[1], []
    for me in np.flatnonzero(asks).tolist():
        near = points[tree.near(counts[me], sizes[me])]
        near = near[joined[near] != joined[me]]
        if not len(near):
            continue
        own = numbers[starts[me] : starts[me] + sizes[me]]
        mine[own] = 1
        firsts = np.cumsum(sizes[near]) - sizes[near]
        at = np.arange(sizes[near].sum()) + np.repeat(starts[near] - firsts, sizes[near])
        shared = np.add.reduceat(mine[numbers[at]], firsts)
        mine[own] = 0
        for other in near[(100 + PERCENT) * shared >= PERCENT * (sizes[near] + sizes[me])].tolist():
            if joined[other] != joined[me]:
                links.append((me, other))
                joined[joined == joined[other]] = joined[me]
    return links


def _block_links(rows: DataFrame) -> DataFrame:
    """Joining links ``a``-``b`` within each ``block``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            found, table = [], table.combine_chunks()
            blocks = table["block"].to_numpy()
            cuts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
            for start, end in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
                part = table.slice(start, end - start)
                sets, nodes = part["shingles"].combine_chunks(), part["node"].to_numpy()
                columns = (part[name].to_numpy() for name in ("component", "point", "asks"))
                sizes = sets.value_lengths().to_numpy().astype(np.int64)
                found += [(nodes[a], nodes[b]) for a, b in joining_links(sizes, sets.flatten().to_numpy(), *columns)]
            both = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last block may go on in the next batch.
            held.append(batch)
            if held[0]["block"][0] == batch["block"][-1]:
                continue
            table = pa.Table.from_batches(held)
            blocks = table["block"].to_numpy()
            cut = int(np.searchsorted(blocks, blocks[-1]))
            yield links(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a long, b long")


def _mixed_cells(members: DataFrame, points: int) -> DataFrame:
    """Cells whose members are not all joined yet, one of all cells with the same members.

    ``main`` is the largest component.  The tree's documents are dealt into ``parts`` and those that
    are not in ``main``, ``rest`` in number, into ``turns``; any part meets any turn in one block.
    """
    by_component = members.groupBy("cell", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark")
    )
    cells = by_component.groupBy("cell").agg(
        F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.bit_xor("mark").alias("mark"),
    ).where("n > main.n")
    blocks = lambda n, size: F.ceil(F.greatest(n / points, size / (points * SHINGLES_PER_POINT))).cast("int")
    rest, rest_size = F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")
    cell = F.struct("cell", F.col("main.component").alias("main"), rest.alias("rest"),
                    blocks(F.col("n"), F.col("size")).alias("parts"), blocks(rest, rest_size).alias("turns"))
    return cells.groupBy("mark", "n").agg(F.min(cell).alias("first")).select("first.*")


def _in_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Each member in every block where it is in the tree, asks or both."""
    mixed = members.join(cells, "cell")
    part, turn = (F.pmod(F.xxhash64("node", F.lit(k)), F.col(n)).cast("int") for k, n in enumerate(("parts", "turns")))
    mixed = mixed.select("*", part.alias("part"), turn.alias("turn"), (F.col("component") != F.col("main")).alias("apart"))
    in_tree = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: F.struct(
        F.xxhash64("cell", "part", t).alias("block"), F.lit(True).alias("point"), (F.col("apart") & (t == F.col("turn"))).alias("asks")))
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.col("apart") & (p != F.col("part")))
    asking = F.transform(elsewhere, lambda p: F.struct(
        F.xxhash64("cell", p, "turn").alias("block"), F.lit(False).alias("point"), F.lit(True).alias("asks")))
    return mixed.select("node", "component", F.inline(F.concat(in_tree, asking)))


def _joined(nodes: DataFrame, docs: DataFrame, points: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that have links."""
    placed = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("cells").alias("cell"))
    full = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    shared = written(placed.join(full, "cell"), "shared-cells")
    wanted = nodes.select("node", "doc_id").join(shared.select("node").distinct(), "node")
    sets = written(node_sets(docs, wanted), "shingle-sets")

    links, members, before = None, shared.withColumn("component", F.col("node")), None
    while True:
        cells = written(_mixed_cells(members, points), "mixed-cells")
        # Hubs join all but a few; they are tried again while that makes large cells easier.
        wide = cells if links is None else cells.where("turns > 1")
        apart = wide.agg(F.sum("rest")).first()[0] or 0
        if links is not None and (not apart or before is not None and apart > 0.8 * before):
            break
        before = None if links is None else apart
        inside = members.join(wide, "cell")
        hubs = inside.where("component = main").groupBy("cell").agg(F.min(F.struct(F.xxhash64("node", F.lit(apart)), "node"))["node"].alias("b"))
        stars = inside.where("component <> main").select("cell", F.col("node").alias("a")).join(hubs, "cell").select("a", "b").distinct()
        found = _linked(stars, sets)
        links = written(found if links is None else links.unionByName(found), "links")
        component = F.coalesce("component", "node").alias("component")
        members = written(shared.join(connected_components(links), "node", "left").select("cell", "node", "size", component), "cell-members")
    found = _block_links(_in_blocks(members, cells).join(sets, "node"))
    return connected_components(links.unionByName(found))


def similar_documents(docs: DataFrame, tree_points: int = TREE_POINTS) -> DataFrame:
    """Size of each document's shingle set and the component of its links.

    Two documents link when they share at least 80% of all their distinct
    shingles.  ``component_id`` is the smallest id reachable by links, the
    document's own included.  A text without words, or null, has an empty
    set and links with nothing.  Rows that repeat an id, or have none, are
    documents like others; a component of rows without ids has none.
    ``class_id`` is equal for documents with the same set.
    """
    drawn = written(sketches(docs), "shingle-sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n_shingles", "cells")).alias("first")
    nodes = written(drawn.where("node is not null").groupBy("node").agg(first).select("node", "first.*"), "shingle-nodes")
    labelled = nodes.select("node", "doc_id").join(_joined(nodes, docs, tree_points), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    labels = labelled.join(smallest, "component").select("node", "smallest")
    return drawn.join(labels, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        F.col("node").alias("class_id"),
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id."""
    kept = similar_documents(docs).where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "_kept_id"), docs["doc_id"].cast("long").eqNullSafe(F.col("_kept_id")), "left_semi")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the component of their near copies."""
    return similar_documents(read_documents(spark, tables_dir))
