"""Exact BPE by dynamic programming over prefixes.

Byte-pair encoding merges pairs in a fixed order.  The encoding of a prefix ends
in exactly one token, and the tokens before it are the encoding of the shorter
prefix.  So one pass over a word can store the last token of every prefix: an
automaton gives the vocabulary tokens that end at a position, and the right one
is the token that can stand after the last token of the prefix before it.
Following these tokens back from the end gives the ids, in linear time for a word
of any length.

Two tokens can stand side by side if merging never joins across their border.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.vocabulary import WORDS, TextEncoder, Vocabulary, vocabulary_path

RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PrefixEncoder:
    """Encodes words and texts with the merges of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.words = regex.compile(WORDS.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.vocabulary = vocabulary
        tokens, merges = {i: t for t, i in vocabulary.ids.items()}, vocabulary.merges()
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {vocabulary.ids[tokens[a] + tokens[b]]: (a, b, rank)
                     for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a token (0: left, 1: right) and the merge that ends each."""
        if (token, side) not in self.edges:
            found, piece, ends = [], token, len(self.ranks)
            while piece is not None:
                found.append((piece, ends))
                *parts, ends = self.made.get(piece, (None, None, 0))
                piece = parts[side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' text leaves the border between them.

        A merge across the border takes place if both of its pieces are there at
        its turn.  Of equal merges the leftmost goes first: the one inside the left
        token precedes it, the one inside the right token doesn't.
        """
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def word(self, data: bytes) -> bytes:
        """Ids of one word, as little-endian unsigned 32-bit integers."""
        last, start = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        fits = self.fits
        for end, (token, size) in self.automaton.iter(data.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            begin = end - size
            if begin:
                pair = (last[begin], token)
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 2_000_000:
                        fits.clear()
                    fit = fits[pair] = self.compatible(*pair)
                if not fit:
                    continue
            last[end], start[end] = token, begin
        ids, at = array("I"), len(data)
        while at:
            ids.append(last[at])
            at = start[at]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text without special tokens, as little-endian unsigned 32-bit integers."""
        parts = []
        for word in self.words.findall(text):
            ids = self.known.get(word)
            if ids is None:
                if len(self.known) > 1_000_000:
                    self.known.clear()
                ids = self.word(word.encode("utf-8"))
                if len(word) < 40:
                    self.known[word] = ids
            parts.append(ids)
        return b"".join(parts)

    def texts(self) -> TextEncoder:
        return TextEncoder(self.encode, {k: array("I", [v]).tobytes() for k, v in self.vocabulary.special.items()})


class Decoder:
    """Joins the bytes of tokens; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {i: t for t, i in vocabulary.ids.items()}
        tokens |= {i: t.encode("utf-8") for t, i in vocabulary.special.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def text(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4")
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


def token_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    A null text counts as empty.  Rows are independent: repeated rows give
    repeated results, and other columns of ``documents`` play no part.
    """

    @F.pandas_udf(RESULT)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PrefixEncoder(Vocabulary(vocabulary_path(vocabulary)))
        texts, decoder = encoder.texts(), Decoder(encoder.vocabulary)
        for batch in batches:
            rows = []
            for text in batch:
                ids = texts.bytes_of(text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoder.text(ids).encode("utf-8")).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", digests(text).alias("found")).select("doc_id", "found.*")


def token_ids(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document; a null text has none."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = PrefixEncoder(Vocabulary(vocabulary_path(vocabulary))).texts()
        for batch in batches:
            yield pd.Series([np.frombuffer(texts.bytes_of(text), "<i4") for text in batch], dtype=object)

    return documents.select("doc_id", ids(F.coalesce("text", F.lit(""))).alias("ids"))


def decoded_texts(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of documents given by their token ``ids``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(Vocabulary(vocabulary_path(vocabulary)))
        for batch in batches:
            yield pd.Series([decoder.text(np.asarray(ids, "<u4").tobytes()) for ids in batch], dtype=object)

    return tokens.select("doc_id", text("ids").alias("text"))
