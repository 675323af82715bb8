"""Score documents by the cross-entropy difference of two matched n-gram models.

A target model is counted on trusted documents and a background model on all of
them.  Both share one vocabulary, every word and every run of symbols in the
documents, and one smoothing, so a token's two losses differ only by what the
documents say.  A low mean difference marks text that is like the target.

The models are class-based bigram models: a token's class is expected from the
class before it, and the token from its class.  The most frequent tokens are
classes of their own, and all others are put together by their endings.  Pairs of
classes are seen often enough to be trusted, which most pairs of words are not,
and there is a fixed number of them.  The counts of tokens are a table as large as
the documents make it: its most frequent ones are looked up in memory, and all
others are joined.

Every token is judged by the counts of all others, or else a word seen once would
be expected by the models that were counted on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stormlake.llm.text import LOWER, PUNCTUATION, SPACES, Texts, mix64, text_blocks, with_id, word_hashes
from stormlake.sources.staging import drop_staged, stage

#: So many of the most frequent tokens are classes of their own; the others share this many.
OWN_CLASSES = 300
ENDINGS = 512
CLASSES = OWN_CLASSES + ENDINGS
#: Stands for the class before a text's first token.
START = CLASSES
#: Tokens that make up at least this share of all are looked up in memory; at most one over
#: the share can.  No other token is frequent enough to weigh on one join task.
FREQUENT_SHARE = 2e-6
#: Pseudo-counts of a class, of all classes after a given one, and of a token in its class.
CLASS_COUNT = 0.5
CONTEXT_COUNT = 100.0
TOKEN_COUNT = 0.05
#: Losses are added as whole billionths of a nat, so that sums do not depend on their order.
UNITS = 1e9
#: Text bytes counted at once.
COUNTED_BYTES = 4 << 20
MODELS = ("target", "background")
#: Per loss its model and how often the judged token is in the counts: ``own`` is the
#: target's for documents that are in it.
LOSSES = {"target": ("target", 0), "own": ("target", 1), "background": ("background", 1)}

#: Per byte 0 for a space, 1 for a part of a word and 2 for a symbol.
_KINDS = np.ones(256, np.int8)
_KINDS[list(PUNCTUATION)] = 2
_KINDS[list(SPACES)] = 0


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's hash and ending, and per text the index of its first one (one entry more)."""
    kinds = _KINDS[texts.data]
    cut = np.ones(len(kinds) + 1, bool)
    cut[1:-1] = kinds[1:] != kinds[:-1]
    cut[texts.bounds] = True
    bounds = np.flatnonzero(cut)
    is_token = kinds[bounds[:-1]] != 0
    starts, ends = bounds[:-1][is_token], bounds[1:][is_token]
    last = LOWER[texts.data[ends - 1]].astype(np.uint64)
    second = np.where(ends - starts > 1, LOWER[texts.data[ends - 2]], 0).astype(np.uint64)
    ending = mix64(last + second * np.uint64(256) + np.uint64(1)) % np.uint64(ENDINGS)
    return word_hashes(texts, starts, ends).view(np.int64), ending.astype(np.int32), np.searchsorted(starts, texts.bounds)


def _token_counts(docs: DataFrame) -> DataFrame:
    """``(token, ending, target, background)``: how often each token is in both models."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_target = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(float)
            for first, texts in text_blocks(batch.column(0), COUNTED_BYTES):
                token, ending, first_token = tokens(texts)
                found, at, which = np.unique(token, return_index=True, return_inverse=True)
                target = np.repeat(in_target[first:first + len(texts)], np.diff(first_token))
                yield pa.RecordBatch.from_arrays([
                    pa.array(found), pa.array(ending[at]), pa.array(np.bincount(which, target, len(found)).astype(np.int64)),
                    pa.array(np.bincount(which, minlength=len(found)), pa.int64())], ["token", "ending", *MODELS])

    return docs.mapInArrow(run, "token long, ending int, target long, background long") \
        .groupBy("token", "ending").agg(*(F.sum(name).alias(name) for name in MODELS))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the sorted keys, and whether it is there at all."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Classes:
    """The tokens that are classes of their own, sorted; all others go by their endings."""

    own: np.ndarray

    def pairs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token's hash, its class with the one before as one number, and each text's first token."""
        token, ending, first_token = tokens(texts)
        at, is_own = find(self.own, token)
        of_token = np.where(is_own, at, OWN_CLASSES + ending)
        before = np.empty_like(of_token)
        before[1:] = of_token[:-1]
        before[first_token[:-1][np.diff(first_token) > 0]] = START
        return token, before * CLASSES + of_token, first_token


def _pair_counts(docs: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other one: a row per model, of a fixed size."""
    size = (CLASSES + 1) * CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(MODELS), size), np.int64)
        for batch in batches:
            in_target = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, texts in text_blocks(batch.column(0), COUNTED_BYTES):
                _, pair, first_token = classes.pairs(texts)
                target = np.repeat(in_target[first:first + len(texts)], np.diff(first_token))
                counts[0] += np.bincount(pair[target], minlength=size)
                counts[1] += np.bincount(pair, minlength=size)
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen]) for c in counts)], ["pair", *MODELS])

    found = docs.mapInArrow(run, "pair long, target long, background long") \
        .groupBy("pair").agg(*(F.sum(name).alias(name) for name in MODELS)).toPandas()
    counts = np.zeros((len(MODELS), size), np.int64)
    counts[:, found["pair"].to_numpy(np.int64)] = found[[*MODELS]].to_numpy(np.int64).T
    return counts


def _pair_losses(counts: np.ndarray) -> np.ndarray:
    """Per loss and pair of classes, the loss of the second after the first, in units."""
    losses = []
    for model, own in LOSSES.values():
        here = counts[MODELS.index(model)].reshape(CLASSES + 1, CLASSES)
        of_class, after = here.sum(axis=0), here.sum(axis=1, keepdims=True)
        share = (np.maximum(of_class - own, 0) + CLASS_COUNT) / (max(of_class.sum() - own, 0) + CLASS_COUNT * CLASSES)
        expected = (np.maximum(here - own, 0) + CONTEXT_COUNT * share) / (np.maximum(after - own, 0) + CONTEXT_COUNT)
        losses.append(np.rint(-UNITS * np.log(expected)).astype(np.int64).ravel())
    return np.array(losses)


def _token_losses(seen: DataFrame) -> DataFrame:
    """``(token, tokens)`` and each token's losses within its class, in units.

    A token that is a class of its own is certain there and has none.
    """
    sums = seen.groupBy("ending").agg(F.count("*").alias("size"), *(F.sum(name).alias(f"all_{name}") for name in MODELS))

    def loss(name: str) -> Column:
        model, own = LOSSES[name]
        here, everything = (F.greatest(F.col(c) - own, F.lit(0)) for c in (model, f"all_{model}"))
        return F.round(-UNITS * F.ln((here + TOKEN_COUNT) / (everything + TOKEN_COUNT * F.col("size")))).cast("long").alias(name)

    return seen.join(F.broadcast(sums), "ending").select("token", F.col("background").alias("tokens"), *map(loss, LOSSES))


def score(docs: DataFrame, in_target: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference``.

    Tokens are words and runs of symbols.  Losses are means in nats per token over
    the whole text, and ``difference`` is the target's minus the background's.  A
    null text or one without tokens has null losses.  A null ``in_target`` is false.
    If no document is in the target, its model is uniform.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       in_target.cast("boolean").alias("in_target"))
    spark, counted = docs.sparkSession, rows.select("text", "in_target")
    seen, seen_path = stage(spark, _token_counts(counted), "token-counts")
    total = seen.agg(F.coalesce(F.sum("background"), F.lit(0))).first()[0]
    own = [r.token for r in seen.orderBy(F.desc("background"), "token").limit(OWN_CLASSES).collect()]
    classes = Classes(np.sort(np.array(own, np.int64)))
    pair_losses = _pair_losses(_pair_counts(counted, classes))
    models, _ = stage(spark, _token_losses(seen.where(~F.col("token").isin(own))), "token-losses")
    drop_staged(spark, seen_path)

    is_frequent = F.col("tokens") >= FREQUENT_SHARE * total
    frequent = models.where(is_frequent).orderBy("token").toPandas()
    known = spark.sparkContext.broadcast((pair_losses, frequent["token"].to_numpy(np.int64), frequent[[*LOSSES]].to_numpy(np.int64).T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_pair, keys, of_key = known.value
        for batch in batches:
            for first, texts in text_blocks(batch.column(3)):
                token, pair, first_token = classes.pairs(texts)
                losses = of_pair[:, pair]
                at, is_known = find(keys, token)
                losses[:, is_known] += of_key[:, at[is_known]]
                rare = ~is_known & ~find(classes.own, token)[1]
                sums = np.concatenate([np.zeros((len(LOSSES), 1), np.int64), np.cumsum(losses, axis=1)], axis=1)
                bounds = np.concatenate([[0], np.cumsum(rare)])[first_token]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(first, len(texts)) for k in range(3)), pa.array(np.diff(first_token), pa.int64()),
                    *(pa.array(x) for x in sums[:, first_token[1:]] - sums[:, first_token[:-1]]),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(token[rare]))],
                    ["id", "row", "in_target", "n_tokens", *LOSSES, "rare"])

    fields = "row long, in_target boolean, n_tokens long, target long, own long, background long, rare array<long>"
    found, _ = stage(spark, rows.select("id", F.monotonically_increasing_id().alias("row"), "in_target", "text")
                     .mapInArrow(run, with_id(rows, "id", fields)), "frequent-losses")
    others = found.select("row", F.explode("rare").alias("token")).join(models.where(~is_frequent), "token") \
        .groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in LOSSES))
    mean = {name: (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))) / F.nullif("n_tokens", F.lit(0)) / UNITS for name in LOSSES}
    return found.join(others, "row", "left") \
        .select(F.col("id").alias(id_col), "n_tokens", F.when(F.col("in_target"), mean["own"]).otherwise(mean["target"]).alias("target_loss"),
                mean["background"].alias("background_loss")) \
        .withColumn("difference", F.col("target_loss") - F.col("background_loss"))
