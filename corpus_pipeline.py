"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before kept and returns their columns as they are, whatever their names;
only the last adds ``shard`` and ``slot``, in place of columns of these names. NULL and empty texts are documents like
any others, and repeated rows are judged alike. No documents give none. ``run`` writes every stage's result as Parquet to a new
folder under the shared checkpoint folder and reads it again for the next, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import decontamination, mixing, quality, sharding, similarity
from starfold.llm.columns import spare
from starfold.llm.jobs import cyclic_weights, judged_faults
from starfold.session import scratch_dir
from starfold.sources.feeds import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    model = quality.learn(docs, judged_faults(spark, folder))
    judged, = spare(docs, "judged")
    return quality.classify(docs, model, out=judged).where(F.col(judged)["accepted"]).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.drop_similar(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, with sources repeated or thinned to their weights."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    return mixing.emit(mixing.plan_mix(rows, cyclic_weights(docs), share=1.0)).select("document.*")


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ``shard`` of 16 and their ``slot`` in it."""
    return sharding.number_slots(sharding.assign_shards(docs, shards=16))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    target = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
