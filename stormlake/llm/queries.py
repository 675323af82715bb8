"""The operators over the standard tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlake.llm import chat, language, lm_score, mixing, pii, sharding
from stormlake.llm.decontaminate import find_leaks
from stormlake.llm.licenses import scan_licenses
from stormlake.llm.near_duplicates import near_duplicates
from stormlake.llm.token_alignment import align_tokens
from stormlake.llm.vector_duplicates import vector_duplicates
from stormlake.llm.whitening import whiten

#: Up to so many trusted ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out of training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 4 = 2"))
    model = language.learn(docs.where("not held_out"))
    predicted = language.identify(docs.select(F.struct("doc_id", "held_out").alias("id"), "text"), model, id_col="id")
    return predicted.select("id.*", "lang_pred", "score", "shares")


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Render the conversations of an event log and digest what reading them back gives."""
    rendered = chat.conversations(events).withColumn("formatted", chat.formatted(F.col("pieces")))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rendered.withColumns({"turns": chat.parse(F.col("formatted")), "learned": chat.learned_text(F.col("pieces"))}) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 64 shards by its id."""
    docs = _table(spark, data_dir, "documents")
    return sharding.assign_shards(spark, docs, F.col("doc_id"), SHARDS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.learn(docs))
    listed = {name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
              for name in ("matches", "spans")}
    kinds = F.transform("matches", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in pii.KINDS]
    counts = [(F.size("matches") - left).cast("long").alias(f"n_{kind}") for left, kind in zip(counts, pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed["matches"], 256).alias("base_sha256"), listed["spans"].alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.95 or more."""
    return vector_duplicates(spark, _table(spark, data_dir, "embeddings"))


def quality_weight(labels: DataFrame) -> DataFrame:
    """``(doc_id, quality_weight)``: labelled good documents are four times as likely as bad ones."""
    return labels.groupBy("doc_id").agg(F.when(F.max("quality") == 1, 2.0).otherwise(0.5).alias("quality_weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sizes = _table(spark, data_dir, "documents") \
        .select("doc_id", "source", F.regexp_count("text", F.lit(mixing.WORD)).alias("size"))
    docs = sizes.join(quality_weight(_table(spark, data_dir, "labels")), "doc_id", "left")
    return mixing.mix(docs, F.col("size"), F.col("quality_weight")) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by how much more they resemble trusted documents than the whole corpus."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    small = trusted.count() <= BROADCAST_IDS
    trusted = trusted.withColumn("trusted", F.lit(True))
    docs = _table(spark, data_dir, "documents").join(F.broadcast(trusted) if small else trusted, "doc_id", "left")
    return lm_score.score(docs, F.col("trusted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened scores on the 16 leading components."""
    return whiten(_table(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and which pairs of them belong together."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
