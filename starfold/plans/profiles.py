"""What the text columns of the feeds really hold, to write cleaning rules and choose column widths from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_text(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for every string column of ``tables``: ``rows``, ``missing`` (NULL) and ``distinct_values``, the ``longest``
    value's characters, and the ``top_value`` with its ``top_rows``; of equally frequent ones the first in code point order.

    Equal values are counted before the shuffle, so a value that fills a column costs one row a task. A column
    without values, or of an empty table, has a row too."""
    texts = {name: [f.name for f in t.schema.fields if isinstance(f.dataType, T.StringType)] for name, t in tables.items()}
    columns = [(name, c, None, 0) for name, found in texts.items() for c in found]
    if not columns:
        raise ValueError("no table has a text column")
    parts = [next(iter(tables.values())).sparkSession.createDataFrame(columns, "feed string, column_name string, value string, n long")]
    for name, found in texts.items():
        if found:
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in found])
            parts.append(tables[name].select(F.lit(name).alias("feed"), F.inline(cells)).withColumn("n", F.lit(1).cast("long")))
    counted = reduce(DataFrame.unionByName, parts).groupBy("feed", "column_name", "value").agg(F.sum("n").alias("n"))
    there = F.col("value").isNotNull()
    best = F.min(F.when(there, F.struct((-F.col("n")).alias("n"), "value")))
    return (counted.groupBy("feed", "column_name").agg(
                F.sum("n").alias("rows"), F.sum(F.when(there, 0).otherwise(F.col("n"))).alias("missing"),
                F.count("value").alias("distinct_values"), F.max(F.char_length("value")).alias("longest"), best.alias("best"))
            .select("feed", "column_name", "rows", "missing", "distinct_values", "longest", F.col("best.value").alias("top_value"),
                    F.coalesce(-F.col("best.n"), F.lit(0)).alias("top_rows")))
