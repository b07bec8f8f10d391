"""Connected components of users linked through shared keys (emails, phone numbers).

Users are never paired with each other inside a key: each key contributes star edges from its members
to its smallest member, so a key shared by a third of all users adds one edge per member, not a
quadratic set of pairs. The components of that edge set are found by alternating the large-star and
small-star operations (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond", 2014), which converges in O(log^2 n) rounds whatever the length of the
chains. Every operation is a partial aggregate (minimum neighbour per node) and a join back to the
edges, in which a node with a huge degree is spread over several tasks. Each round's edges are a
reliable checkpoint in ``spark.checkpoint.dir``, so lineage never grows and a lost executor recomputes
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.joins import HOT_ROWS, split_join
from starfold.session import checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller); no self loops."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _meet(rows: DataFrame, smallest: DataFrame, key: str, hot_rows: int | None) -> DataFrame:
    """``rows`` with the one row of ``smallest`` for their ``key``; without ``hot_rows`` no key can be hot."""
    return rows.join(smallest, key) if hot_rows is None else split_join(rows, smallest, key, hot_rows=hot_rows)


def large_star(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest of the node and its neighbours."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _oriented(_meet(both, smallest, "u", hot_rows).where(F.col("v") > F.col("u"))
                     .select(F.col("v").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = _meet(down, smallest, "u", hot_rows).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def components(links: DataFrame, node: str = "node", key: str = "key", max_rounds: int = 64,
               hot_rows: int = HOT_ROWS) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (rows of ``node`` and a ``key``; a NULL key links
    nothing). ``component`` is the smallest node of its connected component. Keys and nodes with more than
    ``hot_rows`` links are spread over several tasks."""
    checkpoint_dir(links.sparkSession)
    pairs = links.where(F.col(key).isNotNull()).select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint()
    key_min = pairs.groupBy("k").agg(F.min("n").alias("m"))
    hot = lambda rows, each=1: hot_rows if rows.count() * each > hot_rows else None
    edges = _oriented(_meet(pairs, key_min, "k", hot(pairs)).select(F.col("n").alias("a"), F.col("m").alias("b"))).checkpoint()
    for _ in range(max_rounds):
        spread = hot(edges, 2)  # every edge counts for both of its nodes
        nxt = small_star(large_star(edges, spread), spread).checkpoint()
        unchanged = (nxt.join(edges, ["a", "b"], "left_anti").limit(1).count() == 0
                     and edges.join(nxt, ["a", "b"], "left_anti").limit(1).count() == 0)
        edges = nxt
        if unchanged:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence every edge joins a node to the smallest node of its component.
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    nodes = links.select(F.col(node).alias("n")).distinct()
    return (nodes.join(smallest.withColumnRenamed("a", "n"), "n", "left")
            .select(F.col("n").alias(node), F.least(F.col("n"), F.coalesce("m", "n")).alias("component")))
