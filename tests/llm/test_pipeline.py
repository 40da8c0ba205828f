"""The whole corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents() -> list[tuple]:
    """Plain texts, copies, near copies, a shared passage, poor texts and odd rows."""
    draw = random.Random(12)
    text = lambda n: " ".join(f"word{draw.randint(0, 3000)}" for _ in range(n))
    plain = [text(draw.randint(60, 200)) for _ in range(120)]
    passage = text(40)
    texts = plain + [plain[0], f"{plain[1]} more", f"{text(60)} {passage}", f"{text(60)} {passage}", "too short", "", None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, (None, text(80), None, None, None), (None, None, None, None, None)]


def test_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in placed}
    assert not ids & {120, 121, 124, 125, 126}, "copies, near copies and poor texts are gone"
    assert len(ids) > 60
    ends = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
