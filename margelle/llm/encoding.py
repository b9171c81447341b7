"""Byte-level BPE encoding of whole texts with the `tokenizers` library.

Byte-level BPE never merges across the start of a space-led word or of a line, so
the ids of a text are those of its words in a row. Words repeat, so each worker
process keeps the ids of the words it has met (up to a fixed number) and asks the
tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

# Words kept in each worker process; the store starts anew when it is full.
MEMO_WORDS = 800_000

# Runs of white space that a split before each space would divide differently.
# The pattern begins with a space, so the search leaps from space to space.
_WIDE_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
# A line break before a letter or digit is a token of its own, whatever comes before
# it; one before a special token such as <|endoftext|> may merge with others.
_LINE_BREAK = re.compile(r"\n(?=\w)")
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _ByteLetters(dict):
    """How the tokenizer writes the bytes of a letter, by code point."""

    def __init__(self, tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


class _LineStarts(dict):
    """Maps a word that follows a line break to the ids of both."""

    def __init__(self, encoder: TextEncoder):
        self.new = encoder.new_word

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.new(word, "\n", self)
        return ids


class TextEncoder(dict):
    """Maps a word that follows a space to its ids, as little-endian 32-bit bytes."""

    def __init__(self, path: str, max_words: int = MEMO_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _ByteLetters(self.tokenizer)
        self.space = self.letters[32]
        self.line_break = self._ids("\n")
        self.line_starts = _LineStarts(self)
        self.max_words = max_words

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:  # seldom met again as a whole, so only its parts are kept
            first, *rest = _LINE_BREAK.split(word)
            if rest:
                return self[first] + b"".join([self.line_starts[part] for part in rest])
        self[word] = ids = self.new_word(word, " ", self)
        return ids

    def new_word(self, word: str, before: str, known: dict[str, bytes]) -> bytes:
        """The ids of a word after a space or line break, with the help of those `known` there."""
        if len(self) + len(self.line_starts) >= self.max_words:
            self.clear()
            self.line_starts.clear()
        stem = word.rstrip(_PUNCTUATION)
        if not stem.isalpha():
            return self._ids(before + word)
        if len(stem) < len(word):
            return known[stem] + self._tail(word[len(stem) :])
        letters = stem.translate(self.letters)
        if before == " ":
            return _packed([t.id for t in self.tokenize(self.space + letters)])
        return self.line_break + _packed([t.id for t in self.tokenize(letters)])

    @lru_cache(maxsize=10_000)
    def _tail(self, marks: str) -> bytes:
        return self._ids(marks)

    __hash__ = object.__hash__

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit bytes."""
        if not text:
            return b""
        if _WIDE_SPACE.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
