"""Hard negatives: rows of another label that score close to an anchor's positives.

Every vector is cut into two halves, and each half has a codebook.  A pair of codewords names
a cell, so few codewords make many cells, and every row lies in one (an inverted multi-index).
For an anchor, a codeword's half-score is the most that half of any of its members can reach:
the codeword's own product plus the anchor's length times the codeword's radius.  A heap
visits cells by falling sum of half-scores.  The search ends once no cell left can beat what
every wanted window already holds, so its results are exact.

Rows are dealt into shards and anchors into blocks; each pair of them is one task of bounded
size.  The best of every shard are merged by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.common import written
from donorlens.llm.vectors import matrix, whole_vectors

POSITIVES = 5
NEGATIVES = 10
# Percent of the positive's score in which a negative must lie.
WINDOW = (30, 90)
CODEWORDS = 16
# Rows from which the codebooks are drawn; every row is indexed.
SAMPLE_ROWS = 20_000
SHARD_ROWS = 100_000
BLOCK_ANCHORS = 50_000
LEAST_SHARDS = 8
LEAST_SHARD_ROWS = 2_000
# Rows scored at once, gathered from the cells next in order.
VISIT_ROWS = 4096

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def codebook(sample: np.ndarray, size: int = CODEWORDS, rounds: int = 12) -> np.ndarray:
    """Means of ``size`` groups of half-vectors that lie close together."""
    words = np.unique(sample, axis=0)
    words = words[np.random.default_rng(17).permutation(len(words))[:size]].astype(float)
    for _ in range(rounds):
        nearest = _nearest(sample, words)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, sample)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def _nearest(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words * words).sum(axis=1) - 2 * halves @ words.T).argmin(axis=1)


class MultiIndex:
    """The rows of one shard by cell, with a radius per codeword."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> None:
        cut = len(books[0][0])
        halves = x[:, :cut], x[:, cut:]
        near = [_nearest(h, b) for h, b in zip(halves, books, strict=True)]
        order = np.argsort(near[0] * len(books[1]) + near[1], kind="stable")
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        cells = np.bincount(near[0] * len(books[1]) + near[1], minlength=len(books[0]) * len(books[1]))
        self.ends = np.concatenate(([0], np.cumsum(cells))).tolist()
        self.books, self.cut, self.radii = books, cut, []
        for half, book, word in zip(halves, books, near, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, word, np.sqrt(((half - book[word]) ** 2).sum(axis=1)))
            self.radii.append(radius)

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Row numbers in groups, and the most that any row still to come can score."""
        halves = anchor[: self.cut], anchor[self.cut :]
        tops = []
        for half, book, radius in zip(halves, self.books, self.radii, strict=True):
            # A codeword without rows in this shard bounds nothing.
            score = book @ half + np.sqrt(half @ half) * np.where(np.isinf(radius), 0.0, radius)
            score[np.isinf(radius)] = -np.inf
            order = np.argsort(-score)
            tops.append((score[order].tolist(), order.tolist()))
        (first, first_at), (second, second_at) = tops
        heap, seen, rows, n = [(-(first[0] + second[0]), 0, 0)], {(0, 0)}, [], 0
        width, ends = len(second), self.ends
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                break
            if n >= VISIT_ROWS:
                yield np.concatenate(rows), -bound
                rows, n = [], 0
            cell = first_at[i] * width + second_at[j]
            if ends[cell + 1] > ends[cell]:
                rows.append(np.arange(ends[cell], ends[cell + 1]))
                n += ends[cell + 1] - ends[cell]
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(first) and step[1] < width and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-(first[step[0]] + second[step[1]]), *step))
        if rows:
            yield np.concatenate(rows), -np.inf

    def best(self, anchor: np.ndarray, wanted: list[tuple[float, float, int]],
             allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each ``(lowest, highest, count)`` the ids and scores of the best rows in that range.

        ``allowed`` tells from ids and labels which rows may count.  Rows come by falling score, then by id.
        """
        none = np.empty(0, np.int64)
        found = [(none, none)] * len(wanted)
        for rows, bound in self.visits(anchor):
            rows = rows[allowed(self.ids[rows], self.labels[rows])]
            scores = np.rint(self.x[rows] @ anchor).astype(np.int64)
            open_ranges = False
            # Bounds are computed in floating point; a little room keeps them true.
            bound += 1e-9 * (abs(bound) + 1)
            for k, (lowest, highest, count) in enumerate(wanted):
                inside = (scores >= lowest) & (scores <= highest)
                if len(found[k][0]) == count:
                    inside &= scores >= found[k][1][-1]
                ids = np.concatenate([found[k][0], self.ids[rows[inside]]])
                all_scores = np.concatenate([found[k][1], scores[inside]])
                order = np.lexsort((ids, -all_scores))[:count]
                found[k] = ids[order], all_scores[order]
                floor = all_scores[order][-1] if len(order) == count else -np.inf
                open_ranges |= bound >= max(floor, lowest)
            if not open_ranges:
                break
        return found


def _shards(rows: DataFrame, anchors: DataFrame, n_shards: int, n_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Rows and anchors, each copied to the tasks that must compare them."""
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    return rows.select("*", shard, every(n_blocks, "block")), anchors.select("*", block, every(n_shards, "shard"))


def mine(embeddings: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW, shard_rows: int = SHARD_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For each anchor row and each of its positives, the best rows of other labels within the window.

    ``anchor`` selects the anchors.  A row's score is its inner product with the anchor, over the whole
    numbers of ``whole_vectors``; equal scores are ordered by ``vec_id``.  The positives are the first rows of
    the anchor's label, and a negative scores between ``window`` percent of the positive's score.

    Rows without an id, a label or a usable vector take no part.  Rows that repeat an id count once.  An
    anchor alone in its label, and a positive without rows in its window, give no rows.  Components must
    stay below 2**20 in size, so that scores are exact; larger ones raise an error.
    """
    spark = embeddings.sparkSession
    whole = whole_vectors(embeddings.where("vec_id is not null and label is not null"))
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("x"), anchor.alias("anchor"))
    once = whole.select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = written(once.select("vec_id", "row.*"), "labelled-vectors")
    size = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"),
        F.max(F.array_max(F.transform("x", F.abs))).alias("largest"),
    ).first()
    if not size["anchors"]:
        return spark.createDataFrame([], RESULT)
    if size["largest"] >= 1 << 20:
        raise ValueError(f"vector components reach {size['largest']}, beyond what scores hold exactly")
    n, n_blocks = size["n"], -(-size["anchors"] // block_anchors)
    n_shards = max(-(-n // shard_rows), min(LEAST_SHARDS, -(-n // LEAST_SHARD_ROWS)))

    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("x").toArrow()
    sample = matrix(drawn["x"]).astype(float)
    cut = (sample.shape[1] + 1) // 2
    books = codebook(sample[:, :cut]), codebook(sample[:, cut:])

    def search(task: str, schema: str, asked: DataFrame) -> DataFrame:
        """Run ``asked`` anchors against all shards; ``task`` names what is looked for."""

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            names = schema.replace(",", "").split()[::2]
            out: list[tuple] = []
            if left.num_rows and right.num_rows:
                index = MultiIndex(left["vec_id"].to_numpy(), left["label"].to_numpy(), matrix(left["x"]).astype(float), books)
                vectors = matrix(right["x"]).astype(float)
                asking = zip(right["vec_id"].to_pylist(), right["label"].to_pylist(), vectors, strict=True)
                if task == "positives":
                    for me, label, x in asking:
                        same = lambda ids, labels: (labels == label) & (ids != me)
                        ((ids, scores),) = index.best(x, [(-np.inf, np.inf, positives)], same)
                        out += [(me, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
                else:
                    for (me, label, x), scores in zip(asking, right["scores"].to_pylist(), strict=True):
                        other = lambda ids, labels: labels != label
                        # Whole scores s with low * p <= 100 * s <= high * p.
                        ranges = [(-(-window[0] * p // 100), window[1] * p // 100, negatives) for p in scores]
                        for p, (ids, found) in zip(scores, index.best(x, ranges, other), strict=True):
                            out += [(me, p, i, s) for i, s in zip(ids.tolist(), found.tolist(), strict=True)]
            columns = list(zip(*out, strict=True)) if out else [()] * len(names)
            return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})

        placed, asking = _shards(rows.select("vec_id", "label", "x"), asked, n_shards, n_blocks)
        return placed.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(compare, schema)

    def first(df: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
        """The best rows per key; each shard has sent a few at most."""
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = written(rows.where("anchor").select("vec_id", "label", "x"), "anchors")
    near = search("positives", "anchor_id long, positive_id long, positive_score long", anchors)
    near = written(first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    scores = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    asked = anchors.join(scores, anchors["vec_id"] == scores["anchor_id"]).drop("anchor_id")
    asked = written(asked, "anchors-with-positives")
    far = search("negatives", "anchor_id long, positive_score long, negative_id long, negative_score long", asked)
    far = first(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(*RESULT.replace(",", "").split()[::2])
