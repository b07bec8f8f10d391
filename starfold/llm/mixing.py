"""Mix sources to target weights by repeating or thinning their documents.

Spark sums words per source. Targets share the budget by weight; a source whose target would exceed
``max_rate`` times its words stops there, and what it leaves goes to the others by weight, until no
target is above its ceiling. A source's repetition rate is its target over its words. Each document
is emitted ``floor(rate)`` times, plus once more if a hash of its key and the seed falls below the
rate's fraction, so reruns agree and no source, however large, is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.columns import spare, uniform, word_count
from starfold.operators.joins import small_side
from starfold.session import checkpoint_dir


def source_targets(sizes: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """``sizes`` (``source``, ``weight``, ``source_size``; one row per source) with ``target``.

    The level sought is the words per unit of weight. It rises round by round as sources reach their
    ceilings; each round is one aggregate of the source table."""
    ceiling = F.col("source_size") * F.lit(float(max_rate))
    level = 0.0
    while True:
        full = ceiling <= F.col("weight") * F.lit(level)
        used, weight = sizes.agg(F.sum(F.when(full, ceiling)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        risen = (budget - (used or 0.0)) / weight
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sizes.withColumn("target", F.least(ceiling, F.col("weight") * F.lit(level)).cast("double"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_rate: float = 2.0, seed: int = 0,
             source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``.

    ``weights`` has one row (``source``, ``weight``) per source; NULL is a source like any other, and a
    source without a weight gets none of the mix. ``share`` is the mix's words over all words. Columns
    of these names in ``docs`` are replaced. Rows of equal key draw alike."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.drop("size", "source_size", "target", "copies")
    sized = docs.withColumn("size", word_count(text))
    sums = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
    sizes = (sums.join(w, F.col("source").eqNullSafe(F.col("s")), "left")
             .select("source", F.coalesce("weight", F.lit(0.0)).alias("weight"), "source_size").checkpoint())
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    joined, = spare(docs, "mix_source")
    targets = small_side(source_targets(sizes, total * share, max_rate)
                         .select(F.col("source").alias(joined), "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = uniform(key, seed=seed) < rate - F.floor(rate)
    return (sized.join(targets, F.col(source).eqNullSafe(F.col(joined)), "left").drop(joined)
            .withColumn("copies", (F.floor(rate) + extra.cast("int")).cast("int")))


def emit(planned: DataFrame) -> DataFrame:
    """One row per copy of a planned mix, numbered by ``copy`` from 1; documents without copies go."""
    return (planned.where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
