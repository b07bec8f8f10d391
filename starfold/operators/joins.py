"""Star joins with a checked broadcast.

A dimension is broadcast only after a bounded probe proves it has at most ``max_rows`` rows
(``limit(max_rows + 1).count()`` stops reading once the bound is passed). Larger dimensions fall
back to a shuffle join, where adaptive execution splits skewed partitions. Callers aggregate the fact
to the dimension's key first, so the fact side of a shuffle join carries one row per key and a hot
key (the web shop, a repeated sale) cannot overload a task.

Where single rows must meet an aggregate of the same key, ``split_join`` spreads hot keys itself. Adaptive execution
can't: it only splits a join whose inputs both come straight from a shuffle, and it is off in streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import broadcast_row_limit, checkpoint_dir

HOT_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when its size is proven small, else unchanged."""
    limit = broadcast_row_limit(dim.sparkSession) if max_rows is None else max_rows
    return F.broadcast(dim) if has_at_most(dim, limit) else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_rows: int | None = None) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting the dimension only behind a size check."""
    return facts.join(small_side(dim, max_rows), on, how)


def split_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner", hot_rows: int = HOT_ROWS,
               counts: DataFrame | None = None) -> DataFrame:
    """Join in which a key with more than ``hot_rows`` rows of ``left`` is spread over several tasks; ``inner`` or ``left``.

    The rows per key are counted first, or taken from ``counts`` (the keys and ``n``). Rows of a hot key are dealt out by
    a hash of their columns, so a task that runs again deals them the same way; rows equal in every column stay
    together. The right rows of a hot key are copied once for every ``hot_rows`` left rows, so ``right`` should have
    few rows a key. At most one key for every ``hot_rows`` rows can be hot. Rows with a NULL key match nothing
    and are spread as well."""
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how}")
    if counts is None:
        counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_dir(left.sparkSession)
    hot = counts.where(F.col("n") > hot_rows).select(*keys, F.ceil(F.col("n") / hot_rows).cast("int").alias("_parts")).checkpoint()
    if hot.isEmpty():
        return left.join(right, keys, how)
    hot = small_side(hot)
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys]
    part = F.pmod(F.xxhash64(*[F.col(f"l.{c}") for c in left.columns]), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = left.alias("l").join(hot.alias("h"), same, "left").select("l.*", part.alias("_part"))
    copied = (right.join(hot, keys, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts"))
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")
