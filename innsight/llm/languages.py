"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier over hashed
n-grams of bytes learns which languages have it set.  A text gets the language whose
codeword is nearest to the classifiers' answers, each weighted by how well its
classifier separates the training texts; one wrong bit does not change the result.
If two codewords are almost as near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 600
"""Training texts of each language; the sample's size doesn't depend on the corpus."""
FEATURES = 2048
CODE_BITS = 31
AMBIGUOUS = 0.55
UNKNOWN = "und"


def features(text: str) -> np.ndarray:
    """Hashed counts of the text's two- and three-byte sequences, damped and of length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), 1 << 20):
        part = data[at: at + (1 << 20) + 2]
        pairs = part[:-1] * np.uint32(257) + part[1:]
        triples = (pairs[:-1] + np.uint32(1)) * np.uint32(263) + part[2:]
        for grams in (pairs, triples):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes: every way to part them if few, else random ones."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(7)
    codes = (rng.choice([-1.0, 1.0], (n, CODE_BITS + n)) for _ in range(50))
    return max(codes, key=lambda c: (c @ c.T - 1e9 * np.eye(n)).max() * -1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of belief from 0 to 1, and whether another is nearly as good."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        bits = features(text) @ self.weights[:-1] + self.weights[-1]
        losses = (np.log1p(np.exp(-4 * self.codes * bits)) * self.trust).sum(1)
        belief = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(belief[best] / belief.sum())
        return self.languages[best], score, score < AMBIGUOUS


def fit(languages: list[str], examples: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Least-squares classifiers for each bit of the codewords."""
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((FEATURES + 1, 1)), np.ones(1))
    x = np.hstack([examples, np.ones((len(examples), 1))])
    wanted = codes[labels]
    share = 1 / np.bincount(labels, minlength=len(languages))[labels]
    left = x.T * share
    weights = np.linalg.solve(left @ x + 1e-3 * np.eye(x.shape[1]), left @ wanted)
    right = ((x @ weights) * wanted > 0).mean(0)
    return LanguageModel(languages, codes, weights, right / right.sum() * len(right) ** 0.5)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on about ``sample`` texts of each value of ``lang``, chosen by a hash of the row.

    Texts become feature counts on the executors; only these reach the driver.  Rows
    without text, letters or language are passed over.
    """
    labelled = labelled.filter("lang is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fit([], np.zeros((0, FEATURES)), np.zeros(0, int))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype("<f4").tobytes() for t in texts])

    rows = labelled.filter(drawn).filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", counted("text").alias("x")).collect()
    languages = sorted({r["lang"] for r in rows})
    examples = np.array([np.frombuffer(r["x"], "<f4") for r in rows], float).reshape(len(rows), FEATURES)
    return fit(languages, examples, np.array([languages.index(r["lang"]) for r in rows], int))


def language_of(model: LanguageModel, text: Column | str = "text") -> Column:
    """Struct of ``lang_pred``, ``score`` and ``ambiguous``, from the whole text alone."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "ambiguous"])

    return predicted(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their id, that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from those not held out.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts if
    no document has a language.  Repeated rows give repeated results.
    """
    model = learn_languages(documents.filter(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), language_of(model).alias("found")).select(
        "doc_id", "held_out", "found.*")
