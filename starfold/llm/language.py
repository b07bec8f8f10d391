"""Languages of documents as mixtures, inferred by expectation-maximisation.

A language is a distribution over hashed three-byte sequences of its texts' letters, counted over every
training document. A document's sequences are taken as draws from a mixture of the languages;
expectation-maximisation finds the proportions. The set of languages is the one with the highest
penalised likelihood (Bayesian information criterion) among the largest one, two, ... of the mixture.

Training sums counts per language and sequence, so a language with most documents is only a few
thousand rows per task. The model has ``SLOTS`` numbers per language and goes to every task; documents
are judged where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 16
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
UNDETERMINED = "und"


def sequences(text: str) -> np.ndarray:
    """The hashed three-byte sequences of a text, in lower case with blanks for all but letters."""
    data = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())
    b = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    probabilities: np.ndarray  # one row per language, one column per slot


def learn(texts: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count sequences per language over all rows with a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby("l"):
                seen = totals.setdefault(name, np.zeros(SLOTS, np.int64))
                for t in group["t"]:
                    seen += np.bincount(sequences(t), minlength=SLOTS) if len(t) > SLOTS else 0
                short = [t for t in group["t"] if len(t) <= SLOTS]
                if short:
                    seen += np.bincount(np.concatenate([sequences(t) for t in short]), minlength=SLOTS)
        for name, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pd.DataFrame({"l": name, "slot": slots.astype(np.int32), "n": seen[slots]})

    rows = (texts.select(F.col(language).alias("l"), F.col(text).alias("t")).dropna()
            .mapInPandas(count, "l string, slot int, n long").groupBy("l", "slot").agg(F.sum("n").alias("n"))).toArrow().to_pandas()
    languages = sorted(rows["l"].unique())
    counts = np.full((len(languages), SLOTS), smoothing)
    counts[np.searchsorted(languages, rows["l"]) if len(rows) else [], rows["slot"].astype(int)] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(1, keepdims=True))


def fit_mixture(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the rows of ``likelihood`` that best explain ``counts``, and their log-likelihood."""
    share = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(rounds if len(share) > 1 else 0):
        new = share * (likelihood @ (counts / (share @ likelihood))) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(share @ likelihood))


def infer(text: str | None, model: LanguageModel, penalty: float = 1.0) -> dict[str, float]:
    """The languages of a text with their proportions, largest first; none without letters or model."""
    if text is None or not model.languages or not any(map(str.isalpha, text)):
        return {}
    slots, counts = np.unique(sequences(text), return_counts=True)
    likelihood = model.probabilities[:, slots]
    share, _ = fit_mixture(likelihood, counts)
    order = np.argsort(-share, kind="stable")
    best, chosen = -np.inf, None
    for k in range(1, len(order) + 1):
        part, fit = fit_mixture(likelihood[order[:k]], counts)
        value = fit - penalty * k / 2 * np.log(counts.sum() + 1)
        if value <= best:
            break
        best, chosen = value, part
    ranked = sorted(zip(chosen, (model.languages[i] for i in order)), key=lambda x: (-x[0], x[1]))
    return {name: float(p) for p, name in ranked}


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 1.0,
             out: str = "language") -> DataFrame:
    """``docs`` with ``out``: the main language ``name``, its proportion ``share``, and all ``languages`` and
    ``shares`` of the mixture. A text that is NULL or has no letter is ``und`` with share 0."""

    @F.pandas_udf("name string, share double, languages array<string>, shares array<double>")
    def udf(texts: pd.Series) -> pd.DataFrame:
        found = [infer(t, model, penalty) for t in texts]
        return pd.DataFrame({"name": [next(iter(f), UNDETERMINED) for f in found],
                             "share": [min(1.0, next(iter(f.values()), 0.0)) for f in found],
                             "languages": [list(f) for f in found], "shares": [list(f.values()) for f in found]})

    return docs.withColumn(out, udf(F.col(text)))
