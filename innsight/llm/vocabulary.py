"""Byte-level BPE vocabularies and word-wise encoding of whole texts.

A vocabulary file is the JSON that the ``tokenizers`` library reads.  Texts are
cut before each single space that stands between two other characters; no token
crosses such a cut, so the tokens of a repeated word are worked out once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = re.compile(r"(?<=\S)(?= \S)")
ENDS = ",."
CACHE_BYTES = 250_000_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens as bytes with their ids, and the special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.letters = {ord(c): b for c, b in byte_letters().items()}
        self.ids = {self.raw(token): i for token, i in data["model"]["vocab"].items()}
        self.pairs = data["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}

    def raw(self, token: str) -> bytes:
        return token.translate(self.letters).encode("latin-1")

    def merges(self) -> list[tuple[int, int]]:
        """Pairs of ids in the order in which they merge."""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in self.pairs)
        return [(self.ids[self.raw(a)], self.ids[self.raw(b)]) for a, b in pairs]


class SpacedWords(dict):
    """Words that follow a space, and the bytes of each; encodes a word when first asked for it."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.room = encode, CACHE_BYTES
        self.ends = {mark: encode(mark) for mark in ENDS}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside a space forbids a cut there")
        if self.room < 0:
            self.clear()
            self.room = CACHE_BYTES
        if word[-1] in ENDS and word[:-1].isalpha():  # letters and a mark after them never share a token
            out = self[word] = self[word[:-1]] + self.ends[word[-1]]
        else:
            out = self[word] = self.encode(" " + word)
        self.room -= 150 + len(word) + len(out)
        return out


class TextEncoder:
    """Applies ``encode`` to the words of texts and remembers what it returned.

    ``encode`` maps a word, with the space before it, to bytes; the bytes of a
    text are those of its words, joined.  Texts of special tokens (such as an
    end-of-text mark written out) map through ``special``.
    """

    def __init__(self, encode: Callable[[str], bytes], special: dict[str, bytes]):
        self.encode, self.special = encode, special
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.spaced = SpacedWords(encode)

    def bytes_of(self, text: str) -> bytes:
        """The bytes of all words of ``text``, in order."""
        if self.marks and any(mark in text for mark in self.special):
            return b"".join(self.special[x] if i % 2 else self.bytes_of(x) for i, x in enumerate(self.marks.split(text)))
        first, space, rest = text.partition(" ")
        if not space:
            return self.encode(text)
        if first and not first[-1].isspace():
            try:
                return self.encode(first) + b"".join(map(self.spaced.__getitem__, rest.split(" ")))
            except ValueError:
                pass
        return b"".join(map(self.encode, CUT.split(text)))


def library_encoder(path: str) -> TextEncoder:
    """Ids as little-endian unsigned 32-bit integers, encoded by a compiled library.

    The library merges in the order of ids, as such vocabularies number their tokens.
    """
    import tiktoken

    vocabulary = Vocabulary(path)
    coding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=vocabulary.ids, special_tokens={})
    special = {k: array("I", [v]).tobytes() for k, v in vocabulary.special.items()}
    return TextEncoder(lambda w: array("I", coding.encode_ordinary(w)).tobytes(), special)
