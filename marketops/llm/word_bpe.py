"""Exact token ids of white-space separated fields for a lower-casing, word-based BPE tokenizer.

Such a tokenizer drops white space, so the ids of a text are those of its
fields in order.  Fields of plain Latin text are split and lower-cased here and
only their distinct words go through the tokenizer's merges; any other field,
and any that may hold a special token, is left to the tokenizers library.
"""

from __future__ import annotations

import re

import regex
from tokenizers import Tokenizer

from marketops.llm.bpe import byte_alphabet

#: Characters that no normalisation joins with a neighbour and that lower-case to one character.
PLAIN = re.compile("[!-~\xa1-įı-˿]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
CHARACTER_OF = {byte: character for character, byte in byte_alphabet().items()}
REMEMBERED = 300_000


class WordIds(dict):
    """Ids of a lower-cased word or run of marks, as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self.model.tokenize("".join(map(CHARACTER_OF.__getitem__, word.encode("utf-8"))))
        ids = self[word] = b"".join(t.id.to_bytes(4, "little") for t in tokens)
        return ids


class FieldIds(dict):
    """Ids of a field (UTF-8 bytes without ASCII white space), as little-endian 32-bit integers."""

    def __init__(self, description: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words = WordIds(self.tokenizer)

    def __missing__(self, field: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = field.decode("utf-8")
        if PLAIN.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self.words.__getitem__, WORDS.findall(text.lower())))
        else:
            ids = b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[field] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        # bytes.split() cuts at ASCII white space only
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8").split()))
