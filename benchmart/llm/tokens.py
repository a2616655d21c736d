"""Encode texts with the vocabulary file of a public tokenizer.

Texts repeat their words, so each task encodes a word once and looks it up afterwards.
That gives the ids of the whole text because neither kind of vocabulary file used here
joins characters across a single space between two words. If white space has ids of its own,
texts with other white space around a space are encoded whole; if it has none, it only
separates words.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

from .batches import shared_table

# Words remembered per stage and Python process.
CACHE_WORDS = 1_000_000
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Known(dict):
    """Little-endian 32-bit ids by word, for words after a space or words after none."""

    def __init__(self, tokenizer: "WordIds", space: str):
        super().__init__()
        self.tokenizer, self.space = tokenizer, space

    def __missing__(self, word: str) -> bytes | None:
        """The ids of a new word, or None if its white space could join with its neighbours'."""
        if m := SIMPLE.fullmatch(word):
            small = word.lower() if self.tokenizer.lower else word
            ids = (self[m[1]] + self.tokenizer.plain[m[2]] if m[2] else
                   self[small] if small != word else self.tokenizer.letters(self.space, word))
        else:
            whole = not self.tokenizer.spaces or word and word == word.strip()
            ids = self.tokenizer.ids(self.space + word) if whole else None
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids


class WordIds:
    """Encodes texts word by word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spaces = bool(self.ids(" "))  # whether white space has ids in this vocabulary
        self.lower = self.ids("A") == self.ids("a")
        # the bytes of a text as the characters that byte-level vocabularies are written in
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = iter(range(256, 512))
        self.alphabet = {b: chr(b if b in kept else next(other)) for b in range(256)}
        self.plain, self.spaced = Known(self, ""), Known(self, " ")

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, space: str, word: str) -> bytes:
        """The ids of plain Latin letters, straight from the merge table."""
        text = space + word if self.spaces else word
        if space or not word.isascii():  # letters of ASCII are written as they are
            text = text.encode().decode("latin-1").translate(self.alphabet)
        tokens = self.model.tokenize(text)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers."""
        if not self.spaces:
            return b"".join(map(self.plain.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.split(" ")
        try:
            return b"".join([self.plain[first], *map(self.spaced.__getitem__, rest)])
        except TypeError:  # None: white space beside a space, or an empty text
            return self.ids(text)


def word_ids(path: str) -> WordIds:
    """One table per stage, process and vocabulary file."""
    return shared_table(path, lambda: WordIds(path))
