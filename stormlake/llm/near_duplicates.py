"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Every document is the set of its word shingles.  One permutation scatters the
shingles over 32-bit positions; a second one, shifted circularly by one place
per coordinate, then yields the whole signature, so two permutations do the
work of hundreds.  Documents that agree on all coordinates of a band are
candidates, and candidates are linked only if the Jaccard similarity of their
full sets reaches the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormlake.llm.components import connected_components
from stormlake.llm.text import mix64, shingle_sets, text_blocks
from stormlake.sources.staging import stage

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: 60 bands of 6 coordinates miss a pair at the threshold once in a hundred thousand.
BANDS, BAND_ROWS = 60, 6
#: Coordinates of which one bit is kept, 64 to a word, and the most differing bits of a
#: candidate pair: 4.5 standard deviations above what a pair at the threshold has.
BIT_WORDS, MAX_DIFFERENT_BITS = 24, 250
#: The bits of few shingles vary more than that, so sets up to this size are compared as they are.
SMALL_SET = 128


def _permute(positions: np.ndarray, first: int, second: int, spare: np.ndarray) -> None:
    """Apply a permutation of the 32-bit integers in place."""
    np.multiply(positions, np.uint32(first), out=positions)
    np.right_shift(positions, np.uint32(15), out=spare)
    np.bitwise_xor(positions, spare, out=positions)
    np.multiply(positions, np.uint32(second), out=positions)


def shifted_values(elements: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function from ``k`` to the value of every element in coordinate ``k``.

    The returned array is overwritten by the next call.
    """
    places = elements.astype(np.uint32)
    shifted, spare = np.empty_like(places), np.empty_like(places)
    _permute(places, 0x85EBCA6B, 0xC2B2AE35, spare)

    def values(k: int) -> np.ndarray:
        np.subtract(places, np.uint32(k), out=shifted)
        _permute(shifted, 0x9E3779B1, 0x27D4EB2F, spare)
        return shifted

    return values


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of circulant MinHash coordinates per non-empty set."""
    values = shifted_values(np.concatenate(sets))
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((coordinates, len(sets)), np.uint32)
    for k in range(coordinates):
        np.minimum.reduceat(values(k), starts, out=out[k])
    return out.T


def _bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Per set one hash for each band, different for equal coordinates in other bands."""
    coordinates = signatures(sets, bands * rows).reshape(len(sets), bands, rows).astype(np.uint64)
    hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), coordinates.shape[:2])
    for k in range(rows):
        hashes = mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, k])
    return hashes.view(np.int64)


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: int = BANDS,
           rows: int = BAND_ROWS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_hash`` (16 bytes) and ``bands``.

    A null or blank text has no shingles, a null ``set_hash`` and no bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, SHINGLE_WORDS)
                full = [s for s in sets if len(s)]
                hashes = _bands(full, bands, rows) if full else np.empty((0, bands), np.int64)
                bounds = np.cumsum([0, *(bands if len(s) else 0 for s in sets)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.ravel())),
                ], ["doc_id", "n_shingles", "set_hash", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, bands array<long>")


def _full_sets(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(doc_id, shingles, bits, bands)``: every distinct shingle, a short signature and the bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, SHINGLE_WORDS)
                bounds = np.cumsum([0, *map(len, sets)])
                full = np.flatnonzero(np.diff(bounds))
                bits = np.zeros((len(sets), BIT_WORDS * 8), np.uint8)
                if len(full):
                    bits[full] = np.packbits((signatures([sets[i] for i in full], BIT_WORDS * 64) & 1).astype(bool), axis=1)
                buckets = np.zeros((len(sets), bands), np.int64)
                if len(full):
                    buckets[full] = _bands([sets[i] for i in full], bands, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                             pa.array(np.concatenate(sets).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BIT_WORDS, pa.int32()),
                                             pa.array(bits.view(np.int64).ravel())),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()),
                                             pa.array(buckets.ravel())),
                ], ["doc_id", "shingles", "bits", "bands"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>, bits array<long>, bands array<long>")


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether the Jaccard similarity of two arrays of distinct shingles reaches the threshold."""
    less, more, shared = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b)), F.size(F.array_intersect(a, b))
    return (100 * less >= percent * more) & (100 * shared >= percent * (less + more - shared))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b") \
        .where(_similar("of_a", "of_b", percent)) \
        .select("a", "b")


def _placed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with their component so far and ``main``, that of their bucket's pivot."""
    of = groups.select(F.col("node").alias("doc_id"), "component")
    main = groups.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
    return buckets.join(of, "doc_id", "left").join(main, "pivot", "left") \
        .withColumns({"component": F.coalesce("component", "doc_id"), "main": F.coalesce("main", "pivot")})


def _pivots_apart(placed: DataFrame) -> DataFrame:
    """Every member with each pivot that is not yet in its component."""
    return placed.where("component != main") \
        .select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()


def _members_apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members outside their pivot's component, with those of the bucket in another one.

    A pair leaves the join only from the first bucket that it shares, and only
    if the short signatures do not show that the two are too different.
    """
    outside = placed.where("component != main").select("band", "doc_id", F.col("component").alias("of_x"))
    others = placed.join(outside.select("band").distinct(), "band", "left_semi") \
        .select("band", "doc_id", F.col("component").alias("of_y"), "main", "pivot")
    outside, others = (
        side.join(sets.select("doc_id", F.col("bits").alias(f"bits_{name}"), F.col("bands").alias(f"bands_{name}"),
                              F.when(F.size("shingles") <= SMALL_SET, F.col("shingles")).alias(f"set_{name}")), "doc_id")
        .withColumnRenamed("doc_id", name) for side, name in ((outside, "x"), (others, "y")))
    different = sum(F.bit_count(F.col("bits_x")[k].bitwiseXOR(F.col("bits_y")[k])) for k in range(BIT_WORDS))
    return outside.join(others, "band").where("of_x != of_y and y != pivot and (of_y = main or x < y)") \
        .where(F.when(F.col("set_x").isNotNull() & F.col("set_y").isNotNull(), _similar("set_x", "set_y", percent))
               .otherwise(different <= MAX_DIFFERENT_BITS)) \
        .where(F.array_intersect("bands_x", "bands_y")[0] == F.col("band")) \
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold_percent: int = THRESHOLD_PERCENT, bands: int = BANDS,
                    rows: int = BAND_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the one document of each component that has it.  A document without words
    is linked with nothing.  Rows that repeat an id are one document.  A null id
    takes the component of its exact copies, else a null one.  Other columns are
    ignored, and no rows give no rows.

    Equal sets are first reduced to one representative.  In each bucket of a
    band, members are compared with the smallest one; only members that this
    leaves outside its component are then compared with the others, so a large
    group of copies costs links in proportion to its size, not to its square.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches, _ = stage(spark, sketch(docs, bands=bands, rows=rows), "sketches")

    one_each = sketches.where("doc_id is not null and set_hash is not null").groupBy("set_hash") \
        .agg(F.min(F.struct("doc_id", "bands")).alias("one"))
    members = one_each.select(F.col("one.doc_id").alias("doc_id"), F.explode("one.bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets, _ = stage(spark, members.join(crowded.drop("n"), "band"), "buckets")

    sets, _ = stage(spark, _full_sets(docs.join(buckets.select("doc_id").distinct(), "doc_id"), bands, rows), "shingles")
    nearest = buckets.groupBy(F.col("doc_id").alias("b")).agg(F.min("pivot").alias("a")).where("a < b")
    links, _ = stage(spark, _verified(nearest, sets, threshold_percent), "similar")
    for candidates in (_pivots_apart, lambda placed: _members_apart(placed, sets, threshold_percent)):
        groups, _ = connected_components(spark, links)
        more, _ = stage(spark, _verified(candidates(_placed(buckets, groups)), sets, threshold_percent), "similar")
        links = links.unionByName(more)
    groups, _ = connected_components(spark, links)

    leaders = one_each.select("set_hash", F.col("one.doc_id").alias("node")).join(groups, "node", "left") \
        .select("set_hash", F.coalesce("component", "node").alias("component"))
    return sketches.join(leaders, "set_hash", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
