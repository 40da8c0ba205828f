"""SimHash near copies against brute force, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from donorlens.llm import simhash

SCHEMA = "doc_id long, text string, node string, start int"


def words_of(text: str | None) -> list[bytes]:
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text)
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int]) -> list[int]:
    """Index of the first member of each value's component."""
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(values))]


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choices([f"w{i}" for i in range(300)] + ["Été", "THE", "日本"], k=n))
    base = text(900)
    texts = [base, base.upper(), base, None, "", " \n\t", "one", "One Two", "one two", "one two three", "a\xa0b c d"]
    for n in range(25):
        words = base.split()
        for _ in range(n % 5 + 1):
            words[draw.randrange(900)] = "other"
        texts.append("\t".join(words))
    return texts + ["same words again " * 4000, text(40_000)] + [text(draw.randint(1, 60)) for _ in range(60)]


@pytest.mark.parametrize("most", [4096, 3])
def test_documents_equal_brute_force(spark, most):
    texts = made_up_texts()
    rows = [(i + 5, t, "x", 1) for i, t in enumerate(texts)]
    found = simhash.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), most)
    prints = [plain_fingerprint(t) for t in texts]
    expected = {(i + 5, f"{p:016x}", c + 5) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))}
    result = [tuple(r) for r in found.collect()]
    assert set(result) == expected and len(result) == len(texts)
    assert len({c for _, _, c in expected}) < len(texts) - 15


@pytest.mark.parametrize("most", [4096, 40])
def test_chains_of_close_fingerprints(spark, most):
    """Random walks and dense clusters of bits, where one group holds most values."""
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(100)]
    for center in values[:3]:
        for _ in range(150):
            values.append(center ^ sum(1 << b for b in draw.sample(range(20 * (center % 3), 20 * (center % 3) + 24), draw.randint(1, 5))))
    at = values[5]
    for _ in range(60):
        at ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
        values.append(at)
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = [tuple(r) for r in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "node long"), most).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[top(a)] = top(b)
    expected = plain_components(values)
    assert len({top(v) for v in signed}) == len(set(expected))
    assert len({(top(v), c) for v, c in zip(signed, expected)}) == len(set(expected))


def test_links_stay_few_in_a_dense_group():
    prints = np.arange(2000, dtype=np.uint64)
    a, b = simhash.joining_links(prints, 1)
    assert len(a) < len(prints) and np.all(np.bitwise_count(a ^ b) <= 2)


def test_missing_and_repeated_ids(spark):
    text = "some words that make up a text"
    rows = [(None, text, "x", 1), (9, text, "x", 1), (9, text, "x", 1), (4, None, "x", 1), (None, "alone here", "x", 1)]
    found = sorted((str(r["doc_id"]), str(r["component_id"])) for r in simhash.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [("4", "4"), ("9", "9"), ("9", "9"), ("None", "9"), ("None", "None")]
    assert simhash.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
