"""Turn crawled documents into a sharded training corpus.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last adds the shard.  Rows with nulls in any
column, empty texts and repeated ids pass through every stage as its operator
defines, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlake.llm import language, mixing, sharding
from stormlake.llm.decontaminate import find_leaks
from stormlake.llm.near_duplicates import near_duplicates
from stormlake.llm.queries import SHARDS, quality_weight
from stormlake.sources.staging import stage

#: A text whose main language has a smaller share of its words is a jumble.
MIN_LANGUAGE_SHARE = 0.4
#: Up to so many ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``; null ids stay."""
    ids, _ = stage(spark, ids.select("doc_id").where("doc_id is not null").distinct(), "removed")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that are mostly in one known language; null and letterless texts go."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, language.learn(docs), id_col="row")
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(spark, docs, near_duplicates(spark, docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return _without(spark, docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    weights = quality_weight(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(mixing.WORD)).alias("size"))
    copies = mixing.mix(sizes.join(weights, "doc_id", "left"), F.col("size"), F.col("quality_weight")) \
        .groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies")).where("copies > 0")
    # The row travels as one value, so that none of its columns can clash with these.
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")) \
        .join(copies, F.col("id").eqNullSafe(F.col("of"))) \
        .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(spark, docs, F.col("doc_id"), SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs, _ = stage(spark, function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
