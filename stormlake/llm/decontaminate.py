"""Benchmark items that leaked into a training corpus.

A short item inside a long document has next to no Jaccard similarity with it,
so MinHash cannot compare the two as they are.  Items are therefore partitioned
by size, and for each size class documents are cut into overlapping windows of
at most four times an item's size.  Any passage as long as an item lies whole in one
window, where a contained item is similar enough to share a MinHash coordinate.
Candidates are confirmed by the exact share of the item's shingles that the
whole document contains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormlake.llm.near_duplicates import SHINGLE_WORDS, shifted_values, signatures
from stormlake.llm.text import PUNCTUATION, SPACES, Texts, fold_case, shingle_hashes, text_blocks, word_hashes, words

THRESHOLD_PERCENT = 75
#: A contained item shares each coordinate with its window with a chance of 0.17 or more:
#: 64 coordinates miss it less than once in a hundred thousand.
COORDINATES = 64
#: Items searched for in one scan of the documents; more items take more scans.
ITEMS_PER_SCAN = 20_000
SEPARATORS = bytes(sorted({*SPACES, *PUNCTUATION}))


def _shingles(column: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts its first row, the shingles in text order, and each text's first one."""
    for first, texts in text_blocks(column):
        texts = Texts(fold_case(texts.data), texts.bounds)
        starts, ends, first_word = words(texts, SEPARATORS)
        counts = np.diff(first_word)
        hashes, bounds = shingle_hashes(word_hashes(texts, starts, ends), first_word, length)
        whole = np.repeat(counts >= length, np.diff(bounds))
        yield first, hashes[whole], np.concatenate([[0], np.cumsum(np.maximum(counts - length + 1, 0))])


class ItemIndex:
    """Items by size class, with each coordinate's values in order."""

    def __init__(self, ids: list[int], texts: list[str], coordinates: int = COORDINATES):
        self.coordinates, self.ids, self.sets = coordinates, [], []
        for first, hashes, bounds in _shingles(pa.array(texts, pa.string())):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b > a:
                    self.ids.append(ids[first + i])
                    self.sets.append(np.unique(hashes[a:b]))
        # Items without a shingle are known by the hash of all their words, per number of words.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in range(1, SHINGLE_WORDS):
            alone = [(int(hashes[a]), ids[first + i]) for first, hashes, bounds in _shingles(pa.array(texts, pa.string()), length)
                     for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b == a + 1]
            if alone:
                hashes, owners = zip(*sorted(alone))
                self.short[length] = np.array(hashes, np.uint64), np.array(owners, np.int64)
        by_class = defaultdict(list)
        for i, shingles in enumerate(self.sets):
            by_class[len(shingles).bit_length()].append(i)
        self.classes = []
        for bits, items in by_class.items():
            values = signatures([self.sets[i] for i in items], coordinates)
            order = np.argsort(values, axis=0)
            self.classes.append((1 << bits, np.array(items)[order], np.take_along_axis(values, order, axis=0)))

    def short_items(self, column: pa.Array) -> Iterator[tuple[int, int]]:
        """Row and item id wherever a text holds the words of a short item in a row."""
        for length, (known, owners) in self.short.items():
            for first, hashes, bounds in _shingles(column, length):
                low, high = (np.searchsorted(known, hashes, side=side) for side in ("left", "right"))
                found = np.flatnonzero(high > low)
                rows = first + np.searchsorted(bounds, found, side="right") - 1
                yield from sorted({(int(r), int(i)) for r, at in zip(rows, found) for i in owners[low[at]:high[at]]})

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a coordinate in some window of the text."""
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        values = shifted_values(hashes)
        layouts = []
        for stride, _, _ in self.classes:
            pieces = -(-np.diff(bounds) // stride)
            text = np.repeat(np.arange(len(pieces)), pieces)
            first = np.cumsum(pieces) - pieces
            layouts.append((text, bounds[text] + (np.arange(len(text)) - first[text]) * stride))
        for k in range(self.coordinates):
            shifted = values(k)
            for (_, items, known), (text, starts) in zip(self.classes, layouts):
                least = np.minimum.reduceat(shifted, starts)
                least[:-1] = np.where(text[:-1] == text[1:], np.minimum(least[:-1], least[1:]), least[:-1])
                low = np.searchsorted(known[:, k], least)
                high = np.searchsorted(known[:, k], least, side="right")
                for w in np.flatnonzero(high > low):
                    found.update((int(text[w]), int(i)) for i in items[low[w]:high[w], k])
        return found


def _search(docs: DataFrame, index: ItemIndex, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = list(index.short_items(batch.column(1)))
            if short:
                rows, items = zip(*short)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                                                  pa.array(np.ones(len(rows)))], ["doc_id", "item_id", "containment"])
            for first, hashes, bounds in _shingles(batch.column(1)):
                rows, items, shares = [], [], []
                for text, item in sorted(index.candidates(hashes, bounds)):
                    wanted = index.sets[item]
                    shared = np.isin(wanted, hashes[bounds[text]:bounds[text + 1]]).sum()
                    if 100 * shared >= percent * len(wanted):
                        rows.append(first + text)
                        items.append(index.ids[item])
                        shares.append(shared / len(wanted))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                    pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

    return docs.mapInArrow(run, "doc_id long, item_id long, containment double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               threshold_percent: int = THRESHOLD_PERCENT, items_per_scan: int = ITEMS_PER_SCAN) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds a benchmark item.

    Words are runs of letters and digits in any case (A-Z and the accented capitals
    of Latin-1), and an item
    counts as held if the document contains three quarters of its five-word
    shingles.  An item of fewer than five words is held if all its words stand in a
    row; null and empty texts match nothing.  A repeated document or
    item row gives repeated pairs.  An empty table on either side gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    scans = max(1, -(-items.count() // items_per_scan))
    found = []
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).collect()
        found.append(_search(docs, ItemIndex([r.item_id for r in part], [r.text for r in part]), threshold_percent))
    return reduce(DataFrame.unionByName, found)
