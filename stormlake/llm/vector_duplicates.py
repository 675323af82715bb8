"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches the threshold lie within a fixed distance,
epsilon.  Vectors are sorted by their grid cells of that width along the leading
principal directions and cut into blocks of equal length.  Only blocks whose
bounding boxes come that close are joined, and each join halves its intervals
again, leaving out those that are provably too far apart, before it computes
cosines in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormlake.llm.components import connected_components
from stormlake.sources.staging import stage

MIN_COSINE = 0.95
#: Leading principal directions that order and bound the vectors.
DIRECTIONS = 12
#: Vectors per block, and per interval at which halving ends.
BLOCK, LEAF = 4096, 256


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct comparable vectors: ``node`` (smallest id), ``copies``, ``unit`` (length 1)."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return vectors.where("id is not null and vector is not null").where(~broken) \
        .groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")) \
        .withColumn("largest", largest).where("largest > 0").withColumn("scaled", scaled) \
        .withColumn("norm", norm).select("vector", "node", "copies", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of equal width; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def principal_directions(units: DataFrame, width: int, count: int) -> np.ndarray:
    """The ``count`` directions of largest variance over all vectors, as columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total[:width] += rows.T @ rows
            total[width] += rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = np.zeros((width + 1) * width)
    for row in units.select("unit").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[row[0]] = row[1]
    sums = sums.reshape(width + 1, width)
    n = max(1.0, np.trace(sums[:width]))
    mean = sums[width] / n
    return np.linalg.eigh(sums[:width] / n - np.outer(mean, mean))[1][:, ::-1][:, :count]


def _grid_order(units: DataFrame, directions: np.ndarray, width: int, epsilon: float) -> DataFrame:
    """Adds each vector's cells along the principal directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("unit"), width)
            cells = np.floor(rows @ directions / epsilon).astype(np.int32)
            bounds = pa.array(np.arange(len(rows) + 1) * cells.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), batch.column("copies"), pa.array([r.tobytes() for r in rows], pa.binary()),
                pa.ListArray.from_arrays(bounds, pa.array(cells.ravel()))], ["node", "copies", "unit", "cells"])

    return units.select("node", "copies", "unit") \
        .mapInArrow(run, "node long, copies long, unit binary, cells array<int>")


def _spread(rows: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    return rows[a:b].min(axis=0), rows[a:b].max(axis=0)


def join_intervals(left: np.ndarray, right: np.ndarray, directions: np.ndarray, min_cosine: float) \
        -> Iterator[tuple[int, int, np.ndarray]]:
    """First rows and link matrix of every pair of short intervals that may hold links.

    ``right`` may be ``left`` itself; then only intervals in order are joined.
    """
    reach = 2 - 2 * min_cosine + 1e-9
    places = [rows @ directions for rows in (left, right)]

    def join(a: int, b: int, c: int, d: int) -> Iterator[tuple[int, int, np.ndarray]]:
        if a >= b or c >= d or (left is right and c < a):
            return
        (low, high), (low2, high2) = _spread(places[0], a, b), _spread(places[1], c, d)
        apart = np.maximum(0, np.maximum(low - high2, low2 - high))
        if apart @ apart > reach:
            return
        if max(b - a, d - c) <= LEAF:
            links = left[a:b] @ right[c:d].T >= min_cosine
            if links.any():
                yield a, c, links
            return
        mid, mid2 = a + LEAF * -(-(b - a) // (2 * LEAF)), c + LEAF * -(-(d - c) // (2 * LEAF))
        for x, y in ((a, min(mid, b)), (mid, b)):
            for z, w in ((c, min(mid2, d)), (mid2, d)):
                yield from join(x, y, z, w)

    yield from join(0, len(left), 0, len(right))


def _roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the smallest row it is connected with (-1: none)."""
    none = len(links)
    rows = np.where(links.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(links, rows[:, None], none).min(axis=0)
        better = np.minimum(rows, np.where(links, columns, none).min(axis=1))
        if (better == rows).all():
            return np.where(rows < none, rows, -1), np.where(columns < none, columns, -1)
        rows = better


def _joined(pairs: DataFrame, directions: np.ndarray, width: int, min_cosine: float) -> DataFrame:
    """``(node, links, root)`` for every vector with links in a pair of blocks."""
    def join(nodes: list[np.ndarray], copies: list[np.ndarray], units: list[np.ndarray], same: bool) -> pa.RecordBatch:
        ids = np.concatenate(nodes[:1] if same else nodes)
        shift = 0 if same else len(nodes[0])
        counts, ends, roots = np.zeros(len(ids), np.int64), [], []
        for a, c, links in join_intervals(units[0], units[0] if same else units[1], directions, min_cosine):
            if same and a == c:
                np.fill_diagonal(links, False)
            rows, columns = np.arange(a, a + links.shape[0]), np.arange(c, c + links.shape[1])
            counts[rows] += links @ copies[1][columns]
            if not same or a != c:
                counts[columns + shift] += copies[0][rows] @ links
            for at, root in zip((rows, columns + shift), _roots(links)):
                ends.append(at[root >= 0])
                roots.append(rows[root[root >= 0]])
        ends, roots = (np.concatenate(x) if x else np.empty(0, int) for x in (ends, roots))
        label = np.arange(len(ids))
        while (label[ends] != label[roots]).any():
            least = np.minimum(label[ends], label[roots])
            np.minimum.at(label, ends, least)
            np.minimum.at(label, roots, least)
            label = label[label]
        linked = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[linked], counts[linked], ids[label[linked]])],
                                          ["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(name)[i].values for name in ("of_a", "of_b")]
                yield join([s.field("node").to_numpy() for s in sides], [s.field("copies").to_numpy() for s in sides],
                           [np.frombuffer(b"".join(s.field("unit").to_pylist())).reshape(-1, width) for s in sides],
                           batch.column("a")[i] == batch.column("b")[i])

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(run, "node long, links long, root long")


def vector_duplicates(spark: SparkSession, embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      min_cosine: float = MIN_COSINE, directions: int = DIRECTIONS, block: int = BLOCK) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row that has it.
    Vectors that are null, empty or zero or hold a null or non-finite component
    are linked with nothing; a shorter vector counts as if it ended in zeros.
    Equal vectors are compared once and counted as often as they occur.  A null
    id is linked with nothing.  No rows give no rows.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    units, _ = stage(spark, _usable(rows), "units")
    width = units.agg(F.coalesce(F.max(F.size("unit")), F.lit(1))).first()[0]
    axes = principal_directions(units, width, min(width, directions))
    epsilon = float(np.sqrt(2 - 2 * min_cosine))
    ordered = _grid_order(units, axes, width, epsilon).repartitionByRange("cells", "node") \
        .sortWithinPartitions("cells", "node").withColumn("place", F.monotonically_increasing_id())
    ordered, _ = stage(spark, ordered, "ordered")

    # Places count up within each partition; the partitions' sizes turn them into one sequence.
    part = F.shiftright("place", 33)
    before = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    number = F.floor((F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)) / block)
    blocks = ordered.withColumn("part", part).join(before, "part").withColumn("block", number).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "copies", "unit"))).alias("rows"),
        *(f(F.col("cells")[k]).alias(f"{name}{k}") for k in range(axes.shape[1]) for name, f in (("low", F.min), ("high", F.max))))
    blocks, _ = stage(spark, blocks, "blocks")

    # Blocks meet where their cells along the first direction touch; the other directions then part them.
    bounds = [f"{name}{k}" for k in range(axes.shape[1]) for name in ("low", "high")]
    ahead = blocks.select(F.col("block").alias("a"), *(F.col(c).alias(f"a_{c}") for c in bounds),
                          F.explode(F.sequence("low0", "high0")).alias("cell"))
    near = blocks.select(F.col("block").alias("b"), *bounds, F.explode(F.sequence(F.col("low0") - 1, F.col("high0") + 1)).alias("cell"))
    close = F.lit(True)
    for k in range(axes.shape[1]):
        close &= (F.col(f"a_low{k}") <= F.col(f"high{k}") + 1) & (F.col(f"low{k}") <= F.col(f"a_high{k}") + 1)
    pairs = ahead.join(near, "cell").where((F.col("a") <= F.col("b")) & close).select("a", "b").distinct()
    pairs = pairs.join(blocks.select(F.col("block").alias("a"), F.col("rows").alias("of_a")), "a") \
        .join(blocks.select(F.col("block").alias("b"), F.col("rows").alias("of_b")), "b")
    found, _ = stage(spark, _joined(pairs, axes, width, min_cosine), "vector-links")

    groups, _ = connected_components(spark, found.select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = units.select("vector", "node", "copies").join(counts, "node", "left").join(groups, "node", "left") \
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"))
    comparable = F.when(F.col("id").isNotNull(), F.col("vector"))
    return rows.withColumn("vector", comparable).join(of_node, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
