"""Document quality from weak labels: overlapping heuristics, weighed by how they agree.

Simple labellers each flag one defect. Those of one *fault* overlap: ``junk`` is looked for as repetition,
shouting, stray symbols and tables, ``toxic`` as insults and as telling words: words and beginnings of words that stand
in many documents judged toxic and hardly in others, whatever the language. How often each labeller is right is not
known, so expectation-maximisation estimates it from how they agree: which share of documents has the fault, and how
often each labeller flags documents with and without it. The documents count by their pattern of flags, so the
estimate covers all of them through one small table.

The resulting probabilities are the training labels of a logistic scorer over hashed features (flags, shares, words
and beginnings of words). It is fitted on about ``sample`` documents picked by hash, by gradients that the executors
sum up, and then scores every document where it lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.llm.columns import ALNUM, uniform
from starfold.session import checkpoint_dir

SLOTS = 1 << 16
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~!"
RUNS = re.compile(rb"[!-/:-@\[-`{-~]{2,}")
INSULTING_NOUNS = frozenset(b"idiot moron imbecile clown loser scum trash vermin lowlife".split())
INSULTING_ADJECTIVES = frozenset(b"stupid pathetic worthless disgusting brainless despicable".split())
# The labellers of junk with the share from which each flags a text.
JUNK = {"repeated_words": 0.15, "repeated_pairs": 0.5, "capitals": 0.25, "symbols": 0.03, "symbol_runs": 0.1,
        "lone_symbols": 0.1, "bars": 0.1}
TELLING = 3  # labellers that each have a part of the telling words
FAULTS = {"junk": list(JUNK), "toxic": ["insulting_nouns", "insulting_adjectives", "several_insults"]
          + [f"telling_words_{i}" for i in range(TELLING)]}
LABELLERS = [name for names in FAULTS.values() for name in names]
STEPS = 32  # a share is one of so many features
WORDS = 64 + STEPS * len(JUNK)  # the first slot of words; before it flags and shares


def measure(text: bytes) -> tuple[list[float], set[bytes]]:
    """The shares that the labellers of junk look at, in their order, and the text's words in lower case."""
    raw = text.split()
    n = max(1, len(raw))
    count = lambda part: len(text) - len(text.translate(None, part))
    lone = {w for w in set(raw) if len(w) < 4 and not w.translate(ALNUM).strip()}
    return [sum(map(eq, raw, raw[1:])) / n, 1 - len(set(zip(raw, raw[1:]))) / (n - 1) if n > 20 else 0.0,
            count(UPPER) / max(1, count(LETTERS)), count(SYMBOLS) / max(1, len(text)), len(RUNS.findall(text)) / n,
            sum(map(raw.count, lone)) / n, text.count(b" | ") / n], set(text.translate(ALNUM).split())


def beginnings(words: set[bytes]) -> set[bytes]:
    """The words and their first four and six bytes."""
    return words | {w[:4] for w in words} | {w[:6] for w in words}


def flags(shares: list[float], words: set[bytes], parts: set[bytes], telling: dict[bytes, int]) -> list[bool]:
    """What each of ``LABELLERS`` says of a text that ``measure`` gave these for; ``parts`` are its ``beginnings``."""
    nouns, adjectives = len(words & INSULTING_NOUNS), len(words & INSULTING_ADJECTIVES)
    told = {telling[w] for w in telling.keys() & parts}
    return ([x > least for x, least in zip(shares, JUNK.values())] + [nouns > 0, adjectives > 0, nouns + adjectives > 1]
            + [i in told for i in range(TELLING)])


def describe(text: bytes | None, telling: dict[bytes, int]) -> np.ndarray:
    """The slots of a text's features: the labellers that flag it, its shares, its words and their beginnings."""
    shares, words = measure(text or b"")
    parts = beginnings(words)
    return np.array([i for i, x in enumerate(flags(shares, words, parts, telling)) if x]
                    + [64 + STEPS * i + min(STEPS - 1, int(x * STEPS)) for i, x in enumerate(shares)]
                    + sorted({crc32(w) % (SLOTS - WORDS) + WORDS for w in parts}), np.int32)


def telling_words(judged: DataFrame, text: str, fault: str, least: int = 5, most: int = 5_000) -> dict[bytes, int]:
    """Words and beginnings in at least ``least`` of the ``judged`` texts with the ``fault`` and in hardly any without,
    each with the labeller it belongs to; if there are more than ``most``, the commonest."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [Counter(), Counter()]
            for t, bad in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                seen[int(bad)].update(beginnings(set((t or b"").translate(ALNUM).split())))
            yield pd.DataFrame([(w, n, seen[0][w]) for w, n in seen[1].items()] + [(w, 0, n) for w, n in seen[0].items() if w not in seen[1]],
                               columns=["word", "bad", "good"])

    found = (judged.where(F.col(fault).isNotNull()).select(F.col(text).cast("binary"), F.col(fault))
             .mapInPandas(count, "word binary, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where((F.col("bad") >= least) & (F.col("good") * 50 <= F.col("bad"))).orderBy(F.desc("bad"), "word").limit(most).collect())
    return {bytes(r.word): crc32(r.word) % TELLING for r in found}


@dataclass(frozen=True)
class LabelModel:
    """How common a fault is, and how often each labeller flags documents with it and without."""

    prior: float
    found: np.ndarray
    false: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of the fault for each row of 0/1 ``votes``."""
        with_, without = ((votes * np.log(p) + (1 - votes) * np.log(1 - p)).sum(1) for p in (self.found, self.false))
        return 1 / (1 + np.exp(np.clip(without - with_ + np.log(1 - self.prior) - np.log(self.prior), -500, 500)))


def fit_labels(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over the patterns ``votes`` and how many documents have each. ``known`` is 1 or 0
    for patterns of documents that people have judged, which is then settled, else NaN."""
    bad = np.where(np.isnan(known), np.where(votes.any(1), 0.9, 0.01), known)
    for _ in range(rounds):
        yes, no = counts * bad, counts * (1 - bad)
        model = LabelModel(float((yes.sum() + 1) / (counts.sum() + 2)), (yes @ votes + 1) / (yes.sum() + 2),
                           (no @ votes + 0.01) / (no.sum() + 1))
        new = np.where(np.isnan(known), model.posterior(votes), known)
        moved = np.abs(new - bad).max(initial=0)
        bad = new
        if moved < 1e-6:
            break
    return model


def fit_scorer(rows: DataFrame, wanted: str) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic scorer of ``rows``, whose labels are the probabilities
    ``wanted``: a row counts as a case of the fault with that weight, and as none with the rest."""
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col(wanted).alias("weight")),
                    F.struct(F.lit(0.0).alias("label"), (1 - F.col(wanted)).alias("weight")))
    cases = rows.select("features", F.inline(F.filter(sides, lambda x: x["weight"] > 0.01)))
    model = LogisticRegression(weightCol="weight", maxIter=25, regParam=1e-4, standardization=False).fit(cases)
    return np.append(model.coefficients.toArray(), model.intercept)


@dataclass(frozen=True)
class QualityModel:
    labels: dict[str, LabelModel]
    weights: np.ndarray  # one row per fault
    telling: dict[bytes, int]


def learn(docs: DataFrame, judged: DataFrame | None = None, key: str = "doc_id", text: str = "text",
          sample: int = 20_000) -> QualityModel:
    """Weigh the labellers on all of ``docs`` and fit the scorer on about ``sample`` of them.

    ``judged`` may hold judgements by people: ``key`` and, for each fault, 1, 0 or NULL. They settle the
    labels of their documents, of which the scorer gets about ``sample`` more, and show which words tell of a fault."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    faults = list(FAULTS)
    content = F.col(text).cast("binary")
    if judged is None:
        judged = spark.createDataFrame([], f"`{key}` long, " + ", ".join(f"{f} int" for f in faults))
    known = judged.groupBy(F.col(key).alias("k")).agg(*[F.max(f).alias(f) for f in faults]).where(F.coalesce(*faults).isNotNull())
    part = lambda n: F.lit(min(1.0, sample / max(1, n)))
    people = known.where(uniform("k") < part(known.count()))
    drawn = docs.select(F.col(key).alias("k")).where(uniform("k") < part(docs.count())).distinct().join(known, "k", "left_anti")
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
    rows = (texts.join(F.broadcast(people), "k")  # about as many keys as the sample has documents
            .unionByName(texts.join(F.broadcast(drawn), "k"), allowMissingColumns=True).checkpoint())
    telling = telling_words(rows, "text", "toxic")

    @F.pandas_udf("long")
    def pattern(texts: pd.Series) -> pd.Series:
        measured = (measure(t or b"") for t in texts)
        return pd.Series([sum(x << i for i, x in enumerate(flags(shares, words, beginnings(words), telling)))
                          for shares, words in measured], dtype="int64")

    seen = (docs.select(F.col(key).alias("k"), pattern(content).alias("pattern")).join(known, "k", "left")
            .groupBy("pattern", *faults).count().toPandas())  # one row per pattern
    counts = seen["count"].to_numpy(float)
    votes = (seen["pattern"].to_numpy(np.int64)[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    columns = {fault: [LABELLERS.index(x) for x in names] for fault, names in FAULTS.items()}
    labels = {f: fit_labels(votes[:, at], counts, seen[f].to_numpy(float)) for f, at in columns.items()}
    if not len(seen):
        return QualityModel(labels, np.zeros((len(faults), SLOTS + 1)), telling)

    def prepare(text: str | None) -> tuple:
        slots = describe((text or "").encode(), telling)
        said = np.isin(np.arange(len(LABELLERS)), slots).astype(float)[None]
        return (Vectors.sparse(SLOTS, slots, np.ones(len(slots))), *[float(labels[f].posterior(said[:, at])[0]) for f, at in columns.items()])

    made = T.StructType([T.StructField("features", VectorUDT()), *[T.StructField(f"{f}_posterior", T.DoubleType()) for f in faults]])
    table = (rows.select(F.udf(prepare, made)("text").alias("r"), *faults).select("r.*", *faults)
             .select("features", *[F.coalesce(F.col(f).cast("double"), f"{f}_posterior").alias(f) for f in faults]).checkpoint())
    return QualityModel(labels, np.array([fit_scorer(table, f) for f in faults]), telling)


def classify(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "judged",
             limit: float = 0.3) -> DataFrame:
    """``docs`` with ``out``: the probability of each fault and ``accepted``, whether all are below ``limit``.
    A NULL text is judged like an empty one."""

    @F.pandas_udf(", ".join(f"{fault} double" for fault in FAULTS))
    def score(texts: pd.Series) -> pd.DataFrame:
        sums = [model.weights[:, describe(t, model.telling)].sum(1) + model.weights[:, SLOTS] for t in texts]
        return pd.DataFrame(1 / (1 + np.exp(-np.clip(np.array(sums).reshape(-1, len(FAULTS)), -500, 500))), columns=list(FAULTS))

    scored = docs.withColumn(out, score(F.col(text).cast("binary")))
    return scored.withColumn(out, F.col(out).withField("accepted", F.greatest(*[F.col(out)[f] for f in FAULTS]) < limit))
