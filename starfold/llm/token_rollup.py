"""Token counts by source, language and tokenizer version, kept up to date by changes alone.

A batch of changes holds documents with a sign: 1 for one that came in, -1 for one that went; a revised
document is its old form with -1 and its new form with 1. Only changed texts are tokenized. A batch adds its
signed sums, one row per source, language and version, to a folder of its own; the totals are the sum over
all batches, so they can be had at any time without reading a document.

Each try to commit a batch writes a new folder, which counts once Spark has marked it complete, and only one
complete try of a batch counts. So a batch that failed halfway adds nothing, and one that is sent twice, or by
two jobs at once, adds its changes once.
"""

from __future__ import annotations

import os
import uuid
from base64 import b64decode
from dataclasses import dataclass

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the rank files' tokenizers split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOADED: dict[str, tiktoken.Encoding] = {}
KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, tokens long, documents long"


def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks (a token in base 64 and its rank on each line), loaded once."""
    if path not in LOADED:
        with open(path, "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        LOADED[path] = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return LOADED[path]


def count_tokens(docs: DataFrame, path: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with ``out``, the tokens of each whole text; 0 for NULL. Every node needs the file ``path``."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer = encoding(path)
        return pd.Series([len(tokenizer.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(out, count(text))


@dataclass(frozen=True)
class TokenRollup:
    """The totals kept in ``folder``, a path that all executors share. ``tokenizers`` names the versions to count
    and the file of each."""

    spark: SparkSession
    folder: str
    tokenizers: dict[str, str]

    def complete(self) -> dict[str, str]:
        """The folder that counts for each committed batch."""
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = files.globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/*/_SUCCESS")) or []
        tries = sorted((str(s.getPath().getParent().toString()) for s in done), reverse=True)
        return {path.split("/")[-2]: path for path in tries}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the ``changes`` (``text``, ``source``, ``lang``, ``sign``) of the batch of this name; False, without
        reading them, if it has been committed."""
        if f"batch={batch}" in self.complete():
            return False
        counted = None
        for version, path in self.tokenizers.items():
            sums = (count_tokens(changes.select("source", "lang", "sign", "text"), path)
                    .groupBy("source", "lang", F.lit(version).alias("tokenizer"))
                    .agg(F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"),
                         F.sum("sign").cast("long").alias("documents")))
            counted = sums if counted is None else counted.unionByName(sums)
        counted.write.parquet(f"{self.folder}/batch={batch}/try={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """``tokens`` and ``documents`` by source, language (either may be NULL) and tokenizer version, for those that
        have any."""
        paths = list(self.complete().values())
        if not paths:
            return self.spark.createDataFrame([], TOTALS)
        return (self.spark.read.schema(TOTALS).parquet(*paths).groupBy(*KEYS)
                .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
                .where((F.col("documents") != 0) | (F.col("tokens") != 0)))
