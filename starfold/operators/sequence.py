"""The next row in one global order, without gathering all rows into one window partition.

A window with ``ORDER BY`` and no ``PARTITION BY`` runs in a single task. Instead the rows are range
partitioned on the full sort key (Spark samples the key to pick balanced boundaries, and a key that
includes a unique tie-break splits even a run of equal instants), each range is windowed on its own,
and the last row of each range takes the first row of the next non-empty range from a table with one
row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.operators.ranks import ranges


def with_next(df: DataFrame, order: Sequence[str], carry: Sequence[str], prefix: str = "next_",
              partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each column of ``carry``: its value on the following row in the order of
    ``order`` (ascending, NULLs first). The sort key should be unique so that "following" is defined.
    The last row gets NULLs."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order, carry = list(order), list(carry)
    ranged = ranges(df, [F.col(c) for c in order], n)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    within = Window.partitionBy("_range").orderBy(*order)
    rows = ranged.withColumn("_next", F.lead(packed).over(within))
    # One row per non-empty range: its first row. The window over this table sees at most n rows.
    firsts = (ranged.groupBy("_range").agg(F.min_by(packed, F.struct(*order)).alias("_first"))
              .withColumn("_following", F.lead("_first").over(Window.orderBy("_range")))
              .select("_range", "_following"))
    filled = rows.join(F.broadcast(firsts), "_range", "left")
    nxt = F.coalesce(F.col("_next"), F.col("_following"))
    return filled.select(*df.columns, *[nxt.getField(c).alias(prefix + c) for c in carry])

