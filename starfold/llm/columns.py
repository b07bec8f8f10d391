"""Small helpers shared by the corpus operators: spare column names and words of UTF-8 text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Byte tables for ``bytes.translate``: A-Z to lower case, and the same with every ASCII character
# that is neither a letter nor a digit turned into a blank.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)

WORD = r"[^\x20\x09-\x0D]+"


def spare(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``df`` has, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the columns' values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / F.lit(float(1 << 53))


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python at most ``rows`` documents at once in the Spark actions inside, since texts may be long
    and what is made of them longer. The session's own setting is put back."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
