"""Corpus jobs: each takes ``(spark, folder)``, reads the folder's tables whole and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import (context_tree, decontamination, language, mixing, neighbours, quality, repeated_lines, sharding, similarity,
                          source_audit, unigram, url_rules)
from starfold.llm.columns import spare
from starfold.sources.feeds import read_table

URL_RULES = [url_rules.Rule("org/", "allow"), url_rules.Rule("example.org/es/", "block"),
             url_rules.Rule("example.org/en/1", "block"), url_rules.Rule("com/fr/", "allow"),
             url_rules.Rule("com/de/", "block")]


def fold(key: str, folds: int) -> Column:
    """The fold (from 0) that a document's key puts it in."""
    return F.crc32(F.col(key).cast("string")) % folds


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", sharding.text_bytes("text").alias("size"), F.crc32("text").alias("text_crc32"))
    placed = sharding.number_slots(sharding.assign_shards(docs, shards=16).drop("text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from four fifths of those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(fold("doc_id", 5) != 0))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language.name").alias("lang_pred"),
                    F.col("language.share").alias("score"), "language.languages", "language.shares"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    spans, items = F.col("passages.spans"), F.col("passages.items")
    hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0), lambda a, x: a + x)
    return (found.select("doc_id", "passages.n_words", hit.cast("long").alias("n_hit"),
                         F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict under the URL rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2), source: str = "source") -> DataFrame:
    """One row (``source``, ``weight``) per source: sources in order of code points, NULL last, take the
    weights of the cycle in turn."""
    ordered = docs.select(F.col(source).alias("source")).distinct().orderBy(F.col("source").asc_nulls_last())
    ranked = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], cycle[x[1] % len(cycle)]))
    return docs.sparkSession.createDataFrame(ranked, "source string, weight int")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, cyclic_weights(docs), share=1.5, max_rate=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a byte model and under word frequencies, both learnt
    from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    known = docs.where(~F.col("held_out"))
    words = unigram.count_words(known)
    tree = context_tree.learn(known)
    coded = context_tree.settle(docs, tree)
    return (context_tree.complete(unigram.score(coded, words), tree)  # once the texts are no longer carried along
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"),
                    "base_score", (-F.col("code_length") * F.log10(F.lit(2.0))).alias("score")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity.similar_groups(read_table(spark, folder, "documents"))


def judged_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that people have judged, by fault."""
    return read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being junk or toxic, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.classify(docs, quality.learn(docs, judged_faults(spark, folder))).select("doc_id", "judged.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that three or more share stay in the latest one only."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_lines.drop_repeated_lines(docs.withColumn("n_lines", F.size(repeated_lines.split_lines("text")).cast("long")))
    return kept.select("doc_id", "n_lines", repeated_lines.lost_lines("kept").cast("long").alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far every two sources of a language lie apart, and the 200 terms that set each source apart most."""
    return source_audit.audit(read_table(spark, folder, "documents"))
