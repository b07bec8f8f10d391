"""Approximate nearest neighbours: a neighbour graph by NN-descent, and greedy search over it.

The graph gives each vector its ``degree`` nearest vectors found so far. It starts from random blocks, each
compared in full. Then, round by round, every vector introduces its neighbours (and some of those that
have it as one) to each other, since neighbours of neighbours are likely neighbours, and all keep the
nearest they have met, until hardly an edge changes. A search starts at the query's own vector, follows the edges of the nearest
``beam`` vectors seen and ends when a step brings none nearer. Degree and beam grow with the table.

Equal vectors are one node, so a vector with a third of all rows is as cheap as any. A node meets a
bounded number of others in a round, through joins on keys that no node dominates. The graph is built
on single-precision vectors, so neither a very long vector nor a group of near-equal ones blurs the
others' distances; what a search returns is measured on the original ones.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import checkpoint_dir

EDGES = "array<struct<d: float, w: bigint>>"


def usable(vector: str) -> Column:
    """Whether a vector has a direction and only finite numbers."""
    v = F.col(vector).cast("array<double>")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(v, odd) & F.exists(v, lambda x: x != 0), F.lit(False))


def nodes_of(vectors: DataFrame, key: str, vector: str, keep: int) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors (``id``, ``v``) and, for each, the ``keep`` smallest keys that have it (``id``, ``member``)."""
    rows = (vectors.where(usable(vector)).select(F.col(key).alias("member"), F.col(vector).cast("array<double>").alias("v"))
            .withColumn("k", F.xxhash64(F.transform("v", lambda x: x + 0.0))))
    first = Window.partitionBy("k").orderBy("member")
    kept = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep)
    kept = kept.withColumn("id", F.min("member").over(Window.partitionBy("k"))).checkpoint()
    return kept.where(F.col("place") == 1).select("id", "v"), kept.select("id", "member")


def grown(base: int, nodes: int) -> int:
    """``base`` for up to 10,000 nodes and a tenth of it more for each doubling from there."""
    return round(base * (1 + 0.1 * max(0.0, log2(max(1, nodes) / 10_000))))


def nearest_of(block: np.ndarray, ids: np.ndarray, worst: np.ndarray, fresh: np.ndarray, most: int) -> list[tuple]:
    """For each of the vectors in ``block``: up to ``most`` others nearer than its ``worst``. Pairs without a
    ``fresh`` one have met before."""
    x = block.astype(np.float64)
    size = (x * x).sum(1)
    d = size[:, None] + size - 2 * x @ x.T
    d[~(fresh[:, None] | fresh)] = np.inf
    np.fill_diagonal(d, np.inf)
    near = np.argpartition(d, min(most, len(ids)) - 1, 1)[:, :most]
    u, j = np.nonzero(np.isfinite(np.take_along_axis(d, near, 1)))
    w = near[u, j]
    far = np.sqrt(((x[u] - x[w]) ** 2).sum(1)).astype(np.float32)  # the same for a pair in whichever block it meets
    nearer = far < worst[u]
    return list(zip(ids[u[nearer]].tolist(), far[nearer].tolist(), ids[w[nearer]].tolist()))


def meet(groups: DataFrame, most: int) -> DataFrame:
    """Edges (``id``, ``e``) found by comparing the members (``id``, ``code``, ``worst``, ``fresh``) of each row's ``all``."""

    @F.pandas_udf("array<struct<u: bigint, d: float, w: bigint>>")
    def compare(ids: pd.Series, codes: pd.Series, worst: pd.Series, fresh: pd.Series) -> pd.Series:
        return pd.Series([nearest_of(np.frombuffer(b"".join(c), np.float32).reshape(len(i), -1), np.asarray(i), np.asarray(w),
                                     np.asarray(f, bool), most)
                          if len(i) > 1 else [] for i, c, w, f in zip(ids, codes, worst, fresh)])

    found = groups.select(F.explode(compare("all.id", "all.code", "all.worst", "all.fresh")).alias("x"))
    return found.select(F.col("x.u").alias("id"), F.struct("x.d", "x.w").alias("e"), F.lit(False).alias("old"))


def build_graph(nodes: DataFrame, degree: int = 24, settled: float = 0.01, block: int = 500) -> DataFrame:
    """``id`` and ``near``, the ``degree`` nearest nodes found (distance ``d``, node ``w``), nearest first.

    Rounds go on until one changes no more than ``settled`` of all edges."""

    @F.pandas_udf("binary")
    def encode(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, np.float32).tobytes() for v in vectors])

    coded = nodes.select("id", encode("v").alias("code")).checkpoint()
    blocks = max(1, coded.count() // block)
    member = F.struct("id", "code", "worst", "fresh")
    start = coded.withColumn("worst", F.lit(float("inf")).cast("float")).withColumn("fresh", F.lit(True))
    edges = None
    for turn in range(2):
        groups = start.groupBy(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(blocks))).agg(F.collect_list(member).alias("all"))
        met = meet(groups, degree)
        edges = met if edges is None else edges.unionByName(met)

    def keep(edges: DataFrame) -> DataFrame:
        """The nearest of each node's edges, and which of them (``fresh``) it did not have before."""
        near = F.slice(F.array_sort(F.collect_set("e")), 1, degree)
        return (edges.groupBy("id").agg(near.alias("near"), F.collect_set(F.when(F.col("old"), F.col("e.w"))).alias("before"))
                .select("id", "near", F.array_except("near.w", "before").alias("fresh")).checkpoint())

    graph = keep(edges)
    turn = 0
    while True:
        changed, total = graph.agg(F.sum(F.size("fresh")), F.sum(F.size("near"))).first()
        if (changed or 0) <= settled * (total or 0):
            return graph.select("id", "near")
        forward = (graph.select("id", "fresh", F.explode("near.w").alias("other"))
                   .select("id", "other", F.array_contains("fresh", F.col("other")).alias("fresh")))
        some = Window.partitionBy("other").orderBy(F.col("fresh").desc(), F.xxhash64("id", F.lit(turn)))
        back = (forward.withColumn("place", F.row_number().over(some)).where(F.col("place") <= degree)
                .select(F.col("other").alias("id"), F.col("id").alias("other"), "fresh"))
        pairs = (forward.unionByName(back).groupBy(F.col("id").alias("center"))
                 .agg(F.collect_set("other").alias("all"), F.collect_set(F.when(F.col("fresh"), F.col("other"))).alias("new"))
                 .where(F.size("new") > 0).select("center", "new", F.explode("all").alias("id"))
                 .select("center", "id", F.array_contains("new", F.col("id")).alias("fresh")))
        worst = graph.select("id", F.when(F.size("near") < degree, float("inf")).otherwise(F.element_at("near", -1)["d"]).cast("float").alias("worst"))
        groups = pairs.join(coded.join(worst, "id"), "id").groupBy("center").agg(F.collect_list(member).alias("all"))
        old = graph.select("id", F.explode("near").alias("e"), F.lit(True).alias("old"))
        graph = keep(old.unionByName(meet(groups, 4)))
        turn += 1


def search(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
           beam: int | None = None, degree: int | None = None) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that ``queries`` holds for, itself left out:
    ``query_id``, ``rank`` (from 1; ties to the smaller key), ``key`` and ``score``, the Euclidean distance.

    ``beam`` and ``degree`` are 300 and 24 for small tables and grow with the number of distinct vectors.
    Rows whose vector is NULL, zero or has a NULL or non-finite component take no part."""
    checkpoint_dir(vectors.sparkSession)
    nodes, members = nodes_of(vectors, key, vector, k + 1)
    size = nodes.count()
    beam = beam or grown(300, size)
    graph = build_graph(nodes, degree or grown(24, size))
    asked = (vectors.where(queries & usable(vector))
             .select(F.col(key).alias("q"), F.col(vector).cast("array<double>").alias("qv"),
                     F.xxhash64(F.transform(F.col(vector).cast("array<double>"), lambda x: x + 0.0)).alias("k")).distinct())
    entry = nodes.select("id", F.xxhash64(F.transform("v", lambda x: x + 0.0)).alias("k"))
    asked = asked.join(entry, "k").drop("k").checkpoint()

    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(np.sqrt(((np.asarray(x) - np.asarray(y)) ** 2).sum())) for x, y in zip(a, b)], dtype="float64")

    point = F.struct("d", "id")
    # ``seen``: the nearest ``beam`` nodes of each query; ``fresh``: those among them whose edges are still to follow.
    seen = asked.select("q", F.array(F.struct(F.lit(0.0).alias("d"), "id")).alias("seen"), F.array("id").alias("fresh"))
    while True:
        known = seen.select("q", F.explode("seen.id").alias("id"))
        ahead = (seen.select("q", F.explode("fresh").alias("id")).join(graph, "id").select("q", F.explode("near.w").alias("id"))
                 .distinct().join(known, ["q", "id"], "left_anti"))
        measured = (ahead.join(nodes, "id").join(asked.select("q", "qv"), "q").select("q", "id", distance("qv", "v").alias("d"))
                    .groupBy("q").agg(F.slice(F.array_sort(F.collect_list(point)), 1, beam).alias("new")))
        best = F.slice(F.array_sort(F.concat("seen", F.coalesce("new", F.array().cast("array<struct<d: double, id: bigint>>")))), 1, beam)
        seen = (seen.join(measured, "q", "left").withColumn("best", best)
                .select("q", F.col("best").alias("seen"), F.array_except("best.id", "seen.id").alias("fresh")).checkpoint())
        if seen.where(F.size("fresh") > 0).limit(1).count() == 0:
            break
    found = (seen.select("q", F.explode("seen").alias("s")).select("q", "s.id", F.col("s.d").alias("score"))
             .join(members, "id").where(F.col("member") != F.col("q")))
    place = F.row_number().over(Window.partitionBy("q").orderBy("score", "member"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("q").alias("query_id"), "rank", F.col("member").alias(key), "score"))
