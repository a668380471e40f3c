"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section by itself gives other tokens at its edges than the model
sees.  Here a document is encoded once; every token has a span of characters, and
an interval join in the document's own row assigns tokens to sections.  A token
whose characters lie in two sections counts for the section of its first
character, so the counts of all sections add up to the document's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.vocabulary import Vocabulary, library_encoder, vocabulary_path

SECTIONS = "array<struct<section: int, start: long, end: long, n_tokens: long, n_crossing: long>>"


def line_starts(text: str) -> np.ndarray:
    """Sections are lines, each with the line feed that ends it."""
    return np.cumsum([0, *(len(line) + 1 for line in text.split("\n")[:-1])])


class TokenSpans:
    """Start and end of each token in a text, in characters."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        self.encoder = library_encoder(path)
        tokens = {i: t for t, i in vocabulary.ids.items()} | {i: t.encode() for t, i in vocabulary.special.items()}
        inner = range(0x80, 0xC0)  # bytes within a character
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.heads = np.array([sum(b not in inner for b in p) for p in parts])
        self.within = np.array([bool(p) and p[0] in inner for p in parts], np.int64)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(self.encoder.bytes_of(text), "<u4")
        ends = np.cumsum(self.heads[ids])
        return ends - self.heads[ids] - self.within[ids], ends


def section_counts(starts: np.ndarray, spans: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per section, its tokens and those of them that reach into a later section."""
    first = np.searchsorted(starts, spans[0], "right") - 1
    last = np.searchsorted(starts, spans[1] - 1, "right") - 1
    return np.bincount(first, minlength=len(starts)), np.bincount(first[last > first], minlength=len(starts))


def section_tokens(documents: DataFrame, sections: Callable[[str], np.ndarray] = line_starts,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per section of every document, with its span and number of tokens.

    ``sections`` gives the rising start positions of a text's sections, 0 first.  A
    null or empty text has one section without tokens.  Repeated rows give repeated
    results; other columns of ``documents`` play no part.
    """

    @F.pandas_udf(SECTIONS)
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spans = TokenSpans(vocabulary_path(vocabulary))
        for batch in batches:
            found = []
            for text in batch:
                starts = sections(text)
                counts = section_counts(starts, spans.of(text))
                ends = [*starts[1:].tolist(), len(text)]
                found.append([dict(zip(("section", "start", "end", "n_tokens", "n_crossing"), row))
                              for row in zip(range(len(ends)), starts.tolist(), ends, *(c.tolist() for c in counts))])
            yield pd.Series(found)

    found = counted(F.coalesce("text", F.lit(""))).alias("found")
    # Every document has a section.  A plain inline would filter for that first, encoding all texts once more.
    return documents.select("doc_id", found).select("doc_id", F.inline_outer("found"))
