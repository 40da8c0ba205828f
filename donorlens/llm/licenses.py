"""Recognising licences by their sentences.

Texts quote licences with other names, years, line breaks and comment marks, but
the wording of their sentences stays the same.  Each text is normalised and cut into
sentences, and a table of known wordings gives each sentence its identifiers.  These, in
order, are then matched against ordered rules: a rule names a licence and the sentences that
must follow one another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from donorlens.llm.common import id_column, read_documents

# The wording by which a sentence is known, in normalised form (lower case, single
# spaces, no punctuation but in numbers and words).  ``{under}`` stands for "under" after a word such as
# "licensed", ``{version}`` for a version number, which may be missing.
SENTENCES = {
    "apache-grant": "{under} apache(?: software)?(?: license|(?=[ -][0-9])){version}",
    "file-compliance": "you may not use this file except in compliance with the license",
    "file-copy": "you may obtain a copy of the license at",
    "mit-name": "{under} mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby granted",
    "isc-as-is": r"the software is provided as is and (?:\S+ ){1,8}?disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may (?:not )?be used to endorse or promote products",
    "bsd-name": "(?:{under}|governed by an?) (?:[23]-clause |new |simplified |modified )?bsd(?:-style| [23]-clause)? license",
    "gpl-name": "{under} (?:gnu )?(?:general public license|gpl){version}",
    "lgpl-name": "{under} (?:gnu )?(?:(?:lesser|library) general public license|lgpl){version}",
    "agpl-name": "{under} (?:gnu )?(?:affero general public license|agpl){version}",
    "gpl-grant": "{free} gnu general public license{version}{published}",
    "lgpl-grant": "{free} gnu (?:lesser|library) general public license{version}{published}",
    "agpl-grant": "{free} gnu affero general public license{version}{published}",
    "mpl-grant": "subject to the (?:terms of the )?mozilla public license{version}",
    "cc-by": "{under} {cc}(?!-?[a-z]){version}",
    "cc-by-sa": "{under} {cc}-(?:sa|share[ -]?alike)(?!-?[a-z]){version}",
    "cc-by-nc": "{under} {cc}-(?:nc|non-?commercial)(?!-?[a-z]){version}",
    "cc-by-nd": "{under} {cc}-(?:nd|no-?deriv(?:ative)?s)(?!-?[a-z]){version}",
    "cc-by-nc-sa": "{under} {cc}-(?:nc|non-?commercial)-(?:sa|share[ -]?alike)(?!-?[a-z]){version}",
    "cc-by-nc-nd": "{under} {cc}-(?:nc|non-?commercial)-(?:nd|no-?deriv(?:ative)?s)(?!-?[a-z]){version}",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
_PARTS = {
    "{free}": r"free software you can redistribute it and/or modify it under the terms of (?:version (\d+(?:\.\d+)*) of )?the",
    "{published}": "(?: as published by the free software foundation(?: either)?{version})?",
    "{under}": "under(?:" + "|".join(f"(?<={word} under)" for word in ("licensed", "released", "distributed", "available", "to you")) + ")(?: the| an?)?(?: terms of the)?",
    "{cc}": "(?:cc[ -]by|creative commons attribution)",
    "{version}": r"(?:[ -]?(?:version |v ?)?(\d+(?:\.\d+)*))?",
}

# Rules in order: longer ones first, since a rule uses up the sentences that it matches.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache", ["apache-grant", "file-compliance", "file-copy"]),
    ("MPL", ["mpl-grant", "file-compliance", "file-copy"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("Unlicense", ["unlicense", "as-is"]),
    ("Apache", ["apache-grant"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-name"]),
    ("GPL", ["gpl-name"]),
    ("LGPL", ["lgpl-name"]),
    ("AGPL", ["agpl-name"]),
    ("GPL", ["gpl-grant"]),
    ("LGPL", ["lgpl-grant"]),
    ("AGPL", ["agpl-grant"]),
    ("MPL", ["mpl-grant"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("Unlicense", ["unlicense"]),
    ("SPDX", ["spdx"]),
]


def _pattern(sentence: str) -> re.Pattern[str]:
    for part, stands_for in _PARTS.items():
        sentence = sentence.replace(part, stands_for)
    return re.compile(sentence)


_KNOWN = [(name, _pattern(sentence)) for name, sentence in SENTENCES.items()]
# Dots stay inside numbers and at the end of sentences, slashes, plus signs and hyphens inside words.
_PUNCTUATION = re.compile(r"[^\w\s./+-]|(?<!\w)[./+-]+|[/+-]+(?!\w)|(?<=\bv)\.")
_SENTENCE_END = re.compile(r"\.(?: |$)")
_PARAGRAPH_END = re.compile(r"\n\s*\n")
# A tag with one identifier or several, joined by operators in capitals.
_SPDX = re.compile(r"(?i:spdx-license-identifier):?[ \t]*\(*([\w.+-]+(?:[ \t()]+(?:OR|AND|WITH)[ \t()]+[\w.+-]+)*)")
_SPDX_JOINED = re.compile(r"[ \t()]+(?:OR|AND)[ \t()]+")

RESULT = "doc_id long, licenses array<string>, sentences array<string>, unmatched array<string>"


def normalised(text: str) -> str:
    """A text in lower case, without comment marks and punctuation inside sentences, with single spaces."""
    plain = _PARAGRAPH_END.sub(" . ", _PUNCTUATION.sub(" ", text.lower()))
    return " ".join(plain.split()).replace("licence", "license")


def sentence_identifiers(sentence: str, known: list[tuple[str, re.Pattern[str]]] = _KNOWN) -> list[tuple[str, str]]:
    """The identifiers of a normalised sentence, in order of their wording, each with the version it names or ""."""
    places = [(m.start(), name, next(filter(None, m.groups()), "")) for name, wording in known for m in wording.finditer(sentence)]
    return [(name, version) for _, name, version in sorted(places)]


def licence_sentences(text: str) -> list[tuple[str, str]]:
    """The identifiers of all known sentences of a text in order, each with the version it names or ""."""
    found = []
    for i, part in enumerate(_SPDX.split(text)):
        if i % 2:
            found += [("spdx", name.rstrip(".").lower()) for name in _SPDX_JOINED.split(part)]
            continue
        words = normalised(part)
        # A wording that the whole text lacks is in none of its sentences.
        held = [(name, wording) for name, wording in _KNOWN if wording.search(words)]
        if held:
            for sentence in _SENTENCE_END.split(words):
                found += sentence_identifiers(sentence, held)
    return found


def match_rules(found: list[tuple[str, str]]) -> tuple[list[str], list[str]]:
    """Licences named by the rules that match, in order of the text, and sentences left over."""
    names, used, matches = [name for name, _ in found], [False] * len(found), []
    for licence, rule in RULES:
        for start in range(len(names) - len(rule) + 1):
            span = range(start, start + len(rule))
            if names[start : start + len(rule)] == rule and not any(used[i] for i in span):
                version = next((found[i][1] for i in span if found[i][1]), "")
                label = version if licence == "SPDX" else f"{licence}-{version}" if version else licence
                matches.append((start, label))
                for i in span:
                    used[i] = True
    return list(dict.fromkeys(label for _, label in sorted(matches))), [n for n, u in zip(names, used, strict=True) if not u]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every document row: the licences named, the known sentences they
    rest on, and known sentences that complete no rule.

    A text without licence sentences, an empty one and a null one have empty
    lists.  Repeated rows get equal results, and no rows give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, sentences, rest = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = licence_sentences(text)
                licences, unmatched = match_rules(found)
                named.append(licences)
                sentences.append([name for name, _ in found])
                rest.append(unmatched)
            lists = [pa.array(column, pa.list_(pa.string())) for column in (named, sentences, rest)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], names=["doc_id", "licenses", "sentences", "unmatched"])

    return docs.select(id_column(docs), "text").mapInArrow(scan, RESULT)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the licences that their texts name."""
    return scan_licenses(read_documents(spark, tables_dir))
