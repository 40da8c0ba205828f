"""Token ids of whole texts, with a cache of words.

A byte-level BPE model never merges across the pieces that its pattern cuts,
so a text's ids are the ids of its pieces one after the other.  Most words of
a corpus repeat; looking them up costs far less than encoding them again.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex
from tokenizers import Tokenizer

# The pattern of a byte-level pre-tokenizer that uses its built-in one.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space on which regular-expression engines disagree; such texts are encoded whole.
_RARE_SPACE = re.compile(
    "[" + "".join(map(chr, [11, 12, *range(28, 32), 133, 160, 5760, 6158, *range(8192, 8208), 8232, 8233, 8239, 8287, 12288, 65279])) + "]"
)
_CACHE_ENTRIES = 800_000


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder of tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _ascii_only(pattern: str) -> str:
    """The same splitting pattern for texts of ASCII characters, which the faster standard engine can run."""
    known = {r"\p{L}": "A-Za-z", r"\p{N}": "0-9"}

    def plain(part: re.Match[str]) -> str:
        if part[0] in known:
            return f"[{known[part[0]]}]"
        return part[0].replace(r"\p{L}", known[r"\p{L}"]).replace(r"\p{N}", known[r"\p{N}"])

    return re.sub(r"\[[^]]*\]|\\p\{[LN]\}", plain, pattern)


class _Cache(dict):
    """A dictionary that computes missing values and starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class TokenEncoder:
    """Encodes texts to little-endian 32-bit ids with a tokenizer file.

    The ids are those of the library's ``encode`` without added tokens; the name of a special
    token inside a text becomes that token.  Tokenizers with other splitting rules than the
    byte-level ones work too, without the cache.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        settings = json.loads(self._tokenizer.to_str())
        rule = settings["pre_tokenizer"] or {}
        parts = rule.get("pretokenizers", [rule])
        self._chunks = None
        if [p["type"] for p in parts if p] == ["ByteLevel"] and parts[0]["use_regex"] and not parts[0]["add_prefix_space"]:
            self._chunks, pattern = re.compile(r" ?\S+|\s+(?!\S)|\s+"), BYTE_LEVEL_PATTERN
        elif (
            [p["type"] for p in parts if p] == ["Split", "ByteLevel"]
            and (parts[0]["behavior"], parts[0]["invert"], parts[1]["use_regex"]) == ("Removed", True, False)
            and r"\s" in parts[0]["pattern"].get("Regex", "")
        ):
            self._chunks, pattern = re.compile(r"\S+"), parts[0]["pattern"]["Regex"]
        if self._chunks:
            self._pattern = regex.compile(pattern)
            self._ascii_pattern = re.compile(_ascii_only(pattern), re.ASCII)
            normalizer = settings["normalizer"] or {}
            steps = [n["type"] for n in normalizer.get("normalizers", [normalizer]) if n and n.get("pattern") != {"Regex": r"\s+"}]
            # What these steps do to a word of ASCII characters.
            self._fold = {(): str, ("NFC",): str, ("Lowercase",): str.lower, ("NFC", "Lowercase"): str.lower}.get(tuple(steps))
            self._letters = _byte_letters()
            self._pieces = _Cache(self._encode_piece)
            self._words = _Cache(self._encode_word)

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self._letters[32])
        else:
            letters = piece.encode().decode("latin-1").translate(self._letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self._tokenizer.model.tokenize(letters)])

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and self._fold:
            found = self._ascii_pattern.findall(self._fold(word))
        else:
            found = self._pattern.findall(self._tokenizer.normalizer.normalize_str(word) if self._tokenizer.normalizer else word)
        return self._pieces[found[0]] if len(found) == 1 else b"".join(map(self._pieces.__getitem__, found))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        if not text:
            return b""
        lower = text.lower()
        if not self._chunks or any(name in lower for name in self._special) or _RARE_SPACE.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self._words.__getitem__, self._chunks.findall(text)))


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of a file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
