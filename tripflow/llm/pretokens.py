"""Pre-tokens of byte-level BPE tokenizers: the pieces of text that merges never cross."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The split rule of byte-level BPE for texts of ASCII and Latin letters only,
# where the standard library's faster engine gives the same pieces.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[!-/:-@\[-`{{-~]+|\s+(?!\S)|\s+")
_OTHER = re.compile(rf"[^\t\n\r -~{_LETTERS}]")

# Byte-level models name a byte by a character: printable Latin-1 by itself, the
# others by the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_NAMES[ord(" ")])


class PreTokens:
    """Splits texts as a tokenizer file's byte-level rule does.

    Added special tokens are pieces of their own, as the library treats them
    in running text. Encoding the pieces one by one gives the ids of the text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        split = made["pre_tokenizer"] or {}
        if made["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = [t["content"] for t in made["added_tokens"]]
        self.added = frozenset(special)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def __call__(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if _OTHER.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return _LATIN.findall(text)

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one piece, straight from the library's model."""
        if piece in self.added:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece.isascii() and piece.isprintable():
            named = piece.replace(" ", _SPACE)
        else:
            named = piece.encode("utf-8", "replace").decode("latin-1").translate(_BYTE_NAMES)
        return [t.id for t in self.model.tokenize(named)]


@lru_cache(maxsize=4)
def pre_tokens(path: str | None = None) -> PreTokens:
    """The splitter of a tokenizer file, loaded once per Python process.

    Without a path: byte_bpe_50k.json in the folder named by TOKENIZER_DIR,
    looked up in the process that tokenizes.
    """
    return PreTokens(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
