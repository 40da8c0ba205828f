"""Corpus operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from donorlens.llm import (
    jaccard, licenses, mixing, packing, quality, search, sharding, substrings, token_store,
)
from donorlens.llm.token_ids import TokenEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, places int, node string, size int"
BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated lines, odd characters and empty texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Straße", "été", "日本", "don't", "the", "The"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), f"{text(50)}\n{passage} {text(30)}", f"{text(20)} {passage}\t{text(60)}"]
    texts += [None, "", " \t\n\x0b\x0c\r ", "one", "one two three", "One Two Three", "\n".join(["same line again and again here it is"] * 12)]
    texts += [text(30) + " ### $$$ %%% &&&", "a\xa0b　c \x85d", "<|endoftext|> is text", text(6000), "x" * 3000]
    return texts + [text(draw.randint(5, 200)) for _ in range(60)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 1, "n", 2) for i, t in enumerate(made_up_texts())]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The same with rows that repeat and rows without an id."""
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, *rows[4][1:]), (None, *[None] * 7)], SCHEMA)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (bytes(b + 32 if 65 <= b <= 90 else b for b in data) if lower else data).split()


def test_row_filters_keep_all_columns(odd):
    for operator in (quality.keep_good, jaccard.keep_one_each, substrings.cut_repeats, mixing.training_order):
        result = operator(odd)
        assert result.columns == odd.columns
        assert result.count() > 0


def test_search_equals_scoring_every_document(docs, rows):
    bags = {r[0]: Counter(words_of(r[1], lower=True)) for r in rows}
    average = sum(sum(b.values()) for b in bags.values()) / len(bags)
    df = Counter(w for b in bags.values() for w in b)
    idf = {w: math.log1p((len(bags) - n + 0.5) / (n + 0.5)) for w, n in df.items()}

    def score(query: Counter, bag: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / average)
        return sum(q * idf[w] * bag[w] * 2.2 / (bag[w] + norm) for w, q in query.items() if w in bag)

    got = defaultdict(list)
    for r in search.search(docs.where("doc_id % 4 = 0"), docs, top=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.score)
    for query_id in range(0, len(rows), 4):
        expected = sorted((s for b in bags.values() if (s := score(bags[query_id], b)) > 0), reverse=True)[:5]
        assert got[query_id] == pytest.approx(expected)


def test_a_shard_answers_many_queries_together():
    draw = np.random.default_rng(3)
    # Words by number, the first ones in nearly every document; document 7 is repeated as 90.
    counts = draw.poisson(np.repeat([2.0, 0.02], [20, 300]), (100, 320))
    counts[90] = counts[7]
    words, rows = np.nonzero(counts.T)
    arrays = {"ids": np.arange(100) * 10, "lengths": counts.sum(axis=1), "terms": np.unique(words).astype(np.uint64),
              "edges": np.append(np.unique(words, return_index=True)[1], len(words)), "rows": rows.astype(np.uint16),
              "counts": counts.T[words, rows]}
    average = arrays["lengths"].mean()
    gains = counts * 2.2 / np.maximum(counts + 1.2 * (0.25 + 0.75 * arrays["lengths"][:, None] / average), 1e-9)
    asked, terms = np.nonzero(counts[:40])
    weights = draw.random(320)[terms]
    columns = np.arange(20, dtype=np.uint64)
    questions = search.Questions(np.cumsum(np.bincount(asked)), terms.astype(np.uint64), weights, terms < 20, columns)
    table = np.zeros((40, 320))
    table[asked, terms] = weights
    scores = table @ gains.T
    shard = search.ShardSearch(arrays, average, columns)
    floors = np.where(np.arange(40) % 2, np.sort(scores)[:, -3] * (1 - 1e-9), 0)
    queries, ids, found = shard.best(questions, 5, floors)
    assert found == pytest.approx(scores[queries, ids // 10])
    for q in range(40):
        wanted = set(np.argsort(-scores[q])[: 3 if q % 2 else 5] * 10)
        assert wanted == set(ids[queries == q]) and (queries == q).sum() == len(wanted)
    copies = {name: np.repeat(value[:1], 50) if name in ("ids", "lengths") else value for name, value in arrays.items()}
    copies |= {"ids": np.arange(50)[::-1], "terms": np.arange(3, dtype=np.uint64), "edges": np.arange(4) * 50,
               "rows": np.tile(np.arange(50, dtype=np.uint16), 3), "counts": np.ones(150, np.int64)}
    one = search.Questions(np.array([3]), copies["terms"], np.ones(3), np.array([True, True, False]), columns)
    assert search.ShardSearch(copies, average, columns).best(one, 5, np.zeros(1))[1].tolist() == [0, 1, 2, 3, 4]
    same = {i: found[(queries == 7) & (ids == i)] for i in (70, 900)}
    assert len(same[70]) == 1 and same[70] == same[900]


def test_mix_meets_targets(docs, rows):
    result = mixing.mix_sources(docs).collect()
    sizes = {r[0]: len(words_of(r[1])) for r in rows}
    by_source = defaultdict(list)
    for r in result:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 2 * r["size"]
        assert list(r.due) == sorted(r.due) and all(0 <= t <= 1 for t in r.due)
        by_source[r.source].append(r)
    assert sum(found[0].target for found in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for found in by_source.values():
        assert found[0].target <= 2 * found[0].source_size + 1e-6
        assert abs(sum(r.taken for r in found) - found[0].target) <= max(r["size"] for r in found)
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in result}


def shingles_of(text: str | None) -> set[tuple]:
    w = words_of(text, lower=True)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def linked_components(sets: list[set]) -> list[int]:
    """For each set the first one that a chain of 80% overlaps leads to, by comparing all pairs."""
    first = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(first[a], first[b]), min(first[a], first[b])
            first = [new if f == old else f for f in first]
    return first


def test_near_copies_equal_all_pairs(docs, rows):
    sets = [shingles_of(r[1]) for r in rows]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), first) for i, (s, first) in enumerate(zip(sets, linked_components(sets), strict=True))}


def family(n: int) -> list[str]:
    """Variants of one text: neighbours differ little, distant ones do not link."""
    draw = random.Random(8)
    words, found = [f"v{i}" for i in range(150)], []
    for i in range(n):
        changed = list(words)
        for k in range(draw.choice((2, 4, 6))):
            changed[draw.randrange(150)] = f"c{i}x{k}"
        found.append(" ".join(changed))
    return found


@pytest.mark.parametrize("tree_points", [2000, 25])
def test_large_families_are_searched_in_blocks(spark, tree_points, monkeypatch):
    texts = family(200) + [f"{' '.join(f'u{i}' for i in range(90))} end"] * 60
    sets = [shingles_of(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "en", "s", None, 1, "n", 2) for i, t in enumerate(texts)], SCHEMA)
    blocks = []
    whole = jaccard._block_links
    monkeypatch.setattr(jaccard, "_block_links", lambda rows: blocks.append(rows) or whole(rows))
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs, tree_points).collect()}
    assert got == dict(enumerate(linked_components(sets)))
    assert len(set(got.values())) > 2
    sizes = [r["count"] for r in blocks[0].groupBy("block").count().collect()]
    # Parts are dealt out by hash, so they vary around their intended size.
    assert sizes and max(sizes) <= 2 * tree_points * 1.8
    assert whole(blocks[0]).count() <= sum(sizes)


def test_near_copies_without_ids_keep_their_links(spark):
    base = " ".join(f"v{i}" for i in range(90))
    texts = [base, f"{base} more", "alone " * 9]
    rows = [(i, texts[k], "en", "s", None, 1, "n", 2) for i, k in ((None, 0), (7, 1), (None, 2), (None, 0), (3, 2))]
    got = Counter((r.doc_id, r.component_id) for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {(None, 7): 2, (7, 7): 1, (None, 3): 1, (3, 3): 1}


def test_tree_finds_every_set_that_may_overlap():
    counts = np.random.default_rng(1).poisson(3, (300, jaccard.GROUPS)).astype(np.int32)
    counts[150:] = counts[:150]
    sizes = counts.sum(axis=1)
    tree = jaccard.CountTree(counts, sizes)
    for i in range(300):
        shared = np.minimum(counts, counts[i]).sum(axis=1)
        assert sorted(tree.near(counts[i], sizes[i])) == np.flatnonzero(180 * shared >= 80 * (sizes + sizes[i])).tolist()


def test_passages_equal_comparing_every_window(docs, rows):
    first: dict[tuple, int] = {}
    for r in rows:
        w = words_of(r[1])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), r[0])
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.remove_repeats(docs).collect()}
    texts = {r.doc_id: r.text for r in substrings.cut_repeats(docs).collect()}
    for r in rows:
        w = words_of(r[1])
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r[0] for j in range(k, k + 13)}
        kept = [x for j, x in enumerate(w) if j not in gone]
        assert got[r[0]] == (len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
        assert (r[0] in texts) == (bool(kept) or not w)
        if kept:
            assert words_of(texts[r[0]]) == kept


@pytest.mark.parametrize("window", [1, 2, 5, 13, 25, 50])
def test_covers_align_any_two_positions(window):
    period, length = substrings.cover_for(window)
    cover = set(substrings.COVERS[period])
    assert length >= 1 and length + period - 1 == window
    for a in range(period):
        assert any((a + s) % period in cover and s % period in cover for s in range(period))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_ids_equal_the_library(name):
    library = Tokenizer.from_file(tokenizer_path(name))
    encode = TokenEncoder(tokenizer_path(name)).encode
    for text in [t for t in made_up_texts() if t] + ["  two  spaces ", "I'LL don't\n\n x", "ΑΣ Σ́ é ²½", " \n", "🙂🙂 🙂", "a<|endoftext|> b <|ENDOFTEXT|>", "x1y22's_'S 3.14,"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id(docs, rows):
    encode = TokenEncoder(tokenizer_path(BYTE_BPE)).encode
    placed = packing.pack_documents(docs, tokenizer_path(BYTE_BPE)).collect()
    ids = {r[0]: encode(r[1]) + bytes(4) for r in rows}
    ends: dict[int, int] = defaultdict(int)
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and p.length <= 2048
        ends[p.sequence_id] += p.length
        assert zlib.crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32
    assert sum(ends.values()) == sum(len(i) // 4 for i in ids.values())
    assert len(ends) == packing.bins_needed(np.array([p.length for p in placed]), 2048)
    joined = packing.sequence_tokens(docs, docs.sparkSession.createDataFrame(placed), tokenizer_path(BYTE_BPE)).collect()
    assert {s.sequence_id: len(s.ids) // 4 for s in joined} == dict(ends)


def test_lower_bound_never_exceeds_a_packing():
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 101, 60)
        bins, offsets, fills = packing.best_fit(lengths, 100)
        assert fills.max() <= 100 and packing.bins_needed(lengths, 100) <= len(fills)
        assert np.array_equal(np.bincount(bins, lengths), fills)
    assert packing.bins_needed(np.array([51] * 10), 100) == 10


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_inverts(count):
    numbers = np.arange(count)
    places = sharding.permute(numbers, count)
    assert np.array_equal(np.sort(places), numbers)
    assert np.array_equal(sharding.permute(places, count, inverse=True), numbers)


def test_shards_are_even_and_computable(docs, rows):
    result = sharding.shard_documents(docs).collect()
    slots = defaultdict(list)
    for r in result:
        slots[r.shard].append(r.slot)
        assert sharding.row_at(r.shard, r.slot, 16, len(rows)) == r.row_number == r.doc_id
        text = (rows[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_counts(docs, rows):
    for r in quality.judge_quality(docs).collect():
        text = rows[r.doc_id][1] or ""
        w = words_of(text)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        seen = Counter(windows)
        repeated = {j for k, x in enumerate(windows) if seen[x] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_token_store_round_trip(docs, odd, rows, tmp_path):
    path = f"file://{tmp_path}/store"
    token_store.write_token_store(docs, tokenizer_path(WORD_BPE), path)
    encode, start = TokenEncoder(tokenizer_path(WORD_BPE)).encode, 0
    for r in token_store.read_token_store(docs.sparkSession, path).orderBy("doc_id").collect():
        ids = encode(rows[r.doc_id][1]) + (1).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    for name in os.listdir(tmp_path / "store"):
        if name.endswith(".index"):
            arrays = dict(np.load(tmp_path / "store" / name))
            arrays["rows"] = np.roll(arrays["rows"], 1)
            with open(tmp_path / "store" / name, "wb") as out:
                np.savez(out, **arrays)
    with pytest.raises(Exception, match="does not lead to all"):
        token_store.read_token_store(docs.sparkSession, path).collect()
    token_store.write_token_store(odd, tokenizer_path(WORD_BPE), f"{path}-odd")
    assert token_store.read_token_store(docs.sparkSession, f"{path}-odd").count() == odd.count()
    keys = np.random.default_rng(0).choice(1 << 40, 5000, replace=False)
    shifts, slots = token_store.perfect_hash(keys)
    assert sorted(slots) == list(range(5000))
    assert np.array_equal(token_store.find_slots(keys, shifts, 5000), slots)


def test_licence_sentences_and_rules():
    # Licence notices as they stand in files.
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated '
           'documentation files (the "Software"), to deal\nin it. The above copyright notice and this permission notice '
           'shall be included in all\ncopies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
           'WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.')
    name = lambda text: licenses.match_rules(licenses.licence_sentences(text))
    assert name(mit) == (["MIT"], [])
    assert name("Licensed under the Apache License, Version 2.0.\nMore text.") == (["Apache-2.0"], [])
    assert name("Text. Licensed under CC BY-NC 4.0. Released under the MIT License.") == (["CC-BY-NC-4.0", "MIT"], [])
    assert name("// SPDX-License-Identifier: MIT\nint main() {}") == (["mit"], [])
    assert name("We talked about the licence fee.") == ([], [])


# The notices that each licence asks to be put into files, word for word.
GNU = """
    This {0} is free software{1} you can redistribute it and/or
    modify it under the terms of the GNU {2} General Public
    License as published by the Free Software Foundation{3} either
    version {4} of the License, or (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
CREATIVE_COMMONS = "This work is licensed under a Creative Commons Attribution{} International License. To view a copy, visit the site."
NOTICES = {
    "Apache-2.0": """Copyright 2020 Some Owner

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version
1.1 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/""",
    "GPL-2": GNU.format("program", ";", "", ";", 2),
    "GPL-3": GNU.format("program", ":", "", ",", 3),
    "LGPL-2.1": GNU.format("library", ";", "Lesser", ";", 2.1),
    "AGPL-3": GNU.format("program", ":", "Affero", ",", 3),
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "BSD": "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.""",
    "CC-BY-4.0": CREATIVE_COMMONS.format(" 4.0"),
    "CC-BY-SA-4.0": CREATIVE_COMMONS.format("-ShareAlike 4.0"),
    "CC-BY-NC-4.0": CREATIVE_COMMONS.format("-NonCommercial 4.0"),
    "CC-BY-ND-4.0": CREATIVE_COMMONS.format("-NoDerivatives 4.0"),
    "CC-BY-NC-SA-4.0": CREATIVE_COMMONS.format("-NonCommercial-ShareAlike 4.0"),
}


@pytest.mark.parametrize("mark", ["", " * ", "// ", "# "])
@pytest.mark.parametrize("licence", NOTICES)
def test_standard_notices_are_found_whole(licence, mark):
    notice = "\n".join(mark + line for line in NOTICES[licence].split("\n"))
    found = licenses.licence_sentences(f"{notice}\n\nint main() {{}}")
    assert licenses.match_rules(found) == ([licence], [])


# One sentence for every identifier, made up for the test.
KNOWN_SENTENCES = {
    "apache-grant": "Distributed under Apache 2.0",
    "file-compliance": "You may not use this file except in compliance with the License.",
    "file-copy": "You may obtain a copy of the License at https://example.org/x",
    "mit-name": "It is released under the terms of the MIT licence",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": 'The software is provided "as is", without warranty of any kind',
    "isc-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "isc-as-is": 'The software is provided "as is" and the author disclaims all warranties',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "1. Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "* Redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "Neither name may be used to endorse or promote products",
    "bsd-name": "Governed by a BSD-style license",
    "gpl-name": "available under GPL v3",
    "lgpl-name": "available under the LGPL 2.1",
    "agpl-name": "available under the GNU Affero General Public License",
    "gpl-grant": "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 2",
    "lgpl-grant": "free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "agpl-grant": "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "mpl-grant": "This form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "Released under Creative Commons Attribution 4.0",
    "cc-by-sa": "Released under CC BY-SA 4.0",
    "cc-by-nc": "Released under Creative Commons Attribution-NonCommercial 4.0",
    "cc-by-nd": "Released under CC-BY-ND 3.0",
    "cc-by-nc-sa": "Released under CC BY-NC-SA 4.0",
    "cc-by-nc-nd": "Released under CC BY-NC-ND 4.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_every_known_sentence_is_found():
    assert KNOWN_SENTENCES.keys() == licenses.SENTENCES.keys()
    for identifier, sentence in KNOWN_SENTENCES.items():
        for text in (sentence, f"Some words. {sentence}\n\nMore words.", sentence.upper(), sentence.replace(" ", "\n# ")):
            assert [name for name, _ in licenses.licence_sentences(text)] == [identifier], text


def test_wording_does_not_run_over_the_end_of_a_sentence():
    assert licenses.licence_sentences("What it is licensed under. MIT license texts are short.") == []


def test_licences_named_in_running_text():
    name = lambda text: licenses.match_rules(licenses.licence_sentences(text))[0]
    assert name("This project is licensed under the MIT License - see the file.") == ["MIT"]
    assert name("word " * 1000 + "and it is released under the GPLv3, " + "word " * 1000) == ["GPL-3"]
    assert name("It is licensed under the Apache License. 3 files changed.") == ["Apache"]
    assert name("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nand more") == ["mit", "apache-2.0"]


def test_small_sources_are_judged_by_their_own_kind(spark):
    """Code files differ from the prose of their language, however few they are."""
    draw = random.Random(3)
    prose = lambda: " ".join(f"word{draw.randint(0, 9999)}" for _ in range(60))
    code = lambda: " ".join(f"*x{draw.randint(0, 9999)} = &y{draw.randint(0, 9999)} | z;" for _ in range(30))
    rows = [(prose(), "prose") for _ in range(400)] + [(code(), "code") for _ in range(90)] + [(code(), "few") for _ in range(2)]
    # One passage of 16 words repeated among 128: less than the share that no group may have.
    passage = " ".join(f"again{i}" for i in range(16))
    rows.append((f"{passage} {prose()} {passage} {' '.join(prose().split()[:36])}", "prose"))
    docs = spark.createDataFrame([(i, t, "en", s, None, 1, "n", 2) for i, (t, s) in enumerate(rows)], SCHEMA)
    judged = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert [r.kept for i, r in sorted(judged.items())] == [True] * 490 + [False] * 3
    assert not any(r.base_failed for r in judged.values())
    assert quality.keep_good(docs).count() == 490
