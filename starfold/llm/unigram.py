"""Word frequencies of a corpus and the add-one log probability of texts under them.

Counts of all distinct words stay in a Spark table. The most frequent ones, up to ``common``, go to every
task, which settles nearly all words of a text at once; the others are joined with the table, so that the
vocabulary may be of any size and a word in every document never becomes a join key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.columns import LOWER, small_batches, spare
from starfold.llm.context_tree import least_count
from starfold.session import checkpoint_dir


@dataclass(frozen=True)
class WordCounts:
    """``table``: every distinct word with its count ``n``; ``tokens``, ``types``: all and distinct tokens;
    ``texts``: how often the token that ends each text was seen."""

    table: DataFrame
    tokens: int
    types: int
    texts: int


def count_words(texts: DataFrame, text: str = "text") -> WordCounts:
    """Words between ASCII white space, A-Z in lower case; each text, NULL too, has one end token more."""
    checkpoint_dir(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for t in batch.iloc[:, 0]:
                seen.update((t or b"").translate(LOWER).split())
            yield pd.DataFrame({"word": [*seen, None], "n": [*seen.values(), len(batch)]})

    table = (texts.select(F.col(text).cast("binary")).mapInPandas(count, "word binary, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    tokens, types, ends = table.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.col("word").isNull(), F.col("n")))).first()
    return WordCounts(table.where(F.col("word").isNotNull()), tokens or 0, types, ends or 0)


def score(docs: DataFrame, counts: WordCounts, text: str = "text", common: int = 200_000) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens that were counted) and ``base_score``, the log10 probability
    of the text's tokens, each taken one more time than counted. Columns of these names are replaced."""
    docs = docs.drop("n_tokens", "n_known", "base_score")
    top = counts.table.where(F.col("n") >= least_count(counts.table, common)).toArrow()
    known = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))

    @F.pandas_udf("n long, total double, rare array<binary>")
    def settle(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            words = (t or b"").translate(LOWER).split()
            values = np.fromiter(map(known.get, words, repeat(np.nan)), np.float64, len(words))
            open_ = np.flatnonzero(np.isnan(values))
            out.append((len(words), float(np.nansum(values)), [words[i] for i in open_.tolist()]))
        return pd.DataFrame(out, columns=["n", "total", "rare"])

    row, part = spare(docs, "row_number", "settled")
    # Written once, so that a task that runs again can't number rows anew.
    with small_batches(docs.sparkSession):
        first = (docs.withColumn(part, settle(F.col(text).cast("binary"))).drop(text)
                 .withColumn(row, F.monotonically_increasing_id()).checkpoint())
    rare = (first.select(F.col(row).alias("r"), F.explode(f"{part}.rare").alias("word"))
            .groupBy("r", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(counts.table, "word").groupBy("r")
            .agg(F.sum("times").alias("k"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("s")))
    ends = int(counts.texts > 0)
    n = F.col(part)["n"]
    total = F.col(part)["total"] + F.coalesce("s", F.lit(0.0)) + F.log10(F.lit(counts.texts + 1.0))
    return (first.join(rare, F.col(row) == F.col("r"), "left")
            .select(*[c for c in docs.columns if c != text], (n + 1).alias("n_tokens"),
                    (n - F.size(F.col(part)["rare"]) + F.coalesce("k", F.lit(0)) + ends).alias("n_known"),
                    (total - (n + 1) * F.log10(F.lit(counts.tokens + counts.types + 1.0))).alias("base_score")))
