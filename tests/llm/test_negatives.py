"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, x string, anchor int"


def made_up_rows() -> list[tuple]:
    """Clusters with mixed labels, repeated vectors and rows that can't be used."""
    draw = np.random.default_rng(6)
    centers = draw.normal(size=(4, 10))
    rows = []
    for i in range(900):
        v = centers[i % 4] + 0.6 * draw.normal(size=10)
        if i % 11 == 0:
            v = centers[0]  # a group of equal vectors: ties everywhere
        label = None if i % 97 == 5 else int(i % 4 if i % 5 else 9)
        rows.append((i - 3, v.astype(np.float32).tolist(), label, "x", 1))
    rows += [(2001, None, 1, "x", 1), (2002, [float("nan")] * 10, 1, "x", 1), (None, [1.0] * 10, 1, "x", 1), (3000, [1.0] * 10, 77, "x", 1)]
    return rows + rows[3:40]


def plain(rows: list[tuple], anchor) -> set[tuple]:
    seen = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and np.isfinite(v).all():
            seen[i] = (np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64), label)
    out = set()
    for a in filter(anchor, seen):
        x, label = seen[a]
        order = sorted((-int(x @ y), i, other) for i, (y, other) in seen.items() if i != a)
        for p_score, p, _ in [o for o in order if o[2] == label][:5]:
            inside = [o for o in order if o[2] != label and -30 * p_score <= -100 * o[0] <= -90 * p_score]
            out |= {(a, p, rank, n, -p_score, -score) for rank, (score, n, _) in enumerate(inside[:10], 1)}
    return out


@pytest.mark.parametrize("sizes", [(100_000, 50_000), (130, 7)])
def test_negatives_equal_brute_force(spark, sizes):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.mine(df, F.col("vec_id") % 20 == 0, shard_rows=sizes[0], block_anchors=sizes[1]).collect()
    expected = plain(rows, lambda i: i % 20 == 0)
    assert len(found) == len(expected) > 1000 and {tuple(r) for r in found} == expected


def test_search_stops_before_far_cells():
    """Tight, well separated clusters: the bounds spare most rows."""
    draw = np.random.default_rng(7)
    centers = 1000 * draw.choice([-1.0, 1.0], (16, 8))
    x = np.rint(centers[np.arange(60_000) % 16] + draw.normal(size=(60_000, 8)))
    books = negatives.codebook(x[:2000, :4]), negatives.codebook(x[:2000, 4:])
    index = negatives.MultiIndex(np.arange(len(x)), np.zeros(len(x)), x, books)
    visited = []
    allowed = lambda ids, labels: visited.append(len(ids)) or np.ones(len(ids), bool)
    ((ids, scores),) = index.best(x[0], [(-np.inf, np.inf, 5)], allowed)
    expected = sorted((-int(s), i) for i, s in enumerate(x @ x[0]))[:5]
    assert [(-s, i) for i, s in zip(ids.tolist(), scores.tolist())] == expected
    assert sum(visited) < len(x) / 4


def test_empty_and_lonely(spark):
    empty = spark.createDataFrame([], SCHEMA)
    every = F.lit(True)
    assert negatives.mine(empty, every).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 0.0], 1, "x", 1), (2, [1.0, 0.0], 2, "x", 1)], SCHEMA)
    assert negatives.mine(alone, every).count() == 0
    with pytest.raises(ValueError):
        negatives.mine(spark.createDataFrame([(1, [1e9], 1, "x", 1)], SCHEMA), every)
