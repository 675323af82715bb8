"""How the tokens of two tokenizers cover the same text, by diagonal run skipping.

Both tokenizations are held as the byte offsets where tokens end.  Where they
cut a text alike, the n-th end of one equals the end at a fixed shift in the
other, so probes of doubling length jump over such runs.  At the first
difference the group is followed to the next common end, and the shift is
updated.  Many stretches of text are walked at once, each from an offset
where both tokenizers end a token.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from stormlake.llm.text import with_id
from stormlake.sources.staging import stage

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are tokenized in blocks of about this many characters.
BLOCK_CHARS = 1 << 19
#: One possible start of a stretch per so many tokens.
STRETCH = 64
#: So many id pairs (about 50 bytes each) are broadcast with their counts; more are joined by a shuffle.
BROADCAST_PAIRS = 3_000_000
#: A task adds up its pair counts whenever it holds so many.
HELD_PAIRS = 1_000_000
_COUNT_ROW = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        stored = json.loads(byte_level)
        special = {t["content"] for t in stored.get("added_tokens", []) if t["special"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens_a[i] = token
        tokens_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))]
        self.bytes = [pa.array(tokens, pa.large_binary()) for tokens in (tokens_a, tokens_b)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (tokens_a, tokens_b)]
        # Written ids, each followed by the sign for more tokens or for the end of its side of the group.
        self.written = pa.array([f"{i}{sign}" for tokens, end in ((tokens_a, "|"), (tokens_b, ";"))
                                 for i in range(len(tokens)) for sign in (",", end)], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text by both tokenizers; none where their bytes are not a space and the text."""
        ids_a = [self.a.encode_to_numpy(" " + t).astype(np.int64) if t else np.empty(0, np.int64) for t in texts]
        ids_b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        kept = [bool(t) and all(_joined(tokens, ids) == b" " + t.encode() for tokens, ids in zip(self.bytes, pair))
                for t, pair in zip(texts, zip(ids_a, ids_b))]
        none = np.empty(0, np.int64)
        return tuple([ids if keep else none for ids, keep in zip(side, kept)] for side in (ids_a, ids_b))


@lru_cache(maxsize=1)
def _vocabulary(byte_level: bytes, pieces: bytes) -> Vocabulary:
    return Vocabulary(byte_level, pieces)


def _joined(values: pa.Array, places: np.ndarray) -> bytes:
    """The chosen values one after the other."""
    chosen = values.take(pa.array(places))
    data = chosen.buffers()[2]
    return data.to_pybytes() if data is not None else b""


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token of each side, whether a token of the other side ends at the same offset.

    Both arrays rise strictly and end with the same offset.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    if not len(ends_a):
        return cut_a, cut_b
    tries = np.arange(STRETCH - 1, len(ends_a) - 1, STRETCH)
    places = np.searchsorted(ends_b, ends_a[tries])
    alike = ends_b[places] == ends_a[tries]
    i, j = (np.concatenate([[0], at[alike] + 1]) for at in (tries, places))
    stop = np.append(i[1:], len(ends_a))
    probe = np.ones(len(i), np.int64)
    while len(i):
        # Compare both sides at the current shift, as far as each stretch's probe reaches.
        length = np.minimum(np.minimum(probe, stop - i), len(ends_b) - j)
        first = np.concatenate([[0], np.cumsum(length)[:-1]])
        offset = np.arange(length.sum()) - np.repeat(first, length)
        at_a, at_b = np.repeat(i, length) + offset, np.repeat(j, length) + offset
        run = np.minimum(np.minimum.reduceat(np.where(ends_a[at_a] == ends_b[at_b], STRETCH * len(ends_a), offset), first), length)
        same = offset < np.repeat(run, length)
        cut_a[at_a[same]] = cut_b[at_b[same]] = True
        i, j = i + run, j + run
        # Elsewhere follow the group to the next offset where both sides end.
        open_ = np.flatnonzero(run < length)
        while len(open_):
            a, b = ends_a[i[open_]], ends_b[j[open_]]
            i[open_] += a < b
            j[open_] += b < a
            met = open_[a == b]
            cut_a[i[met]] = cut_b[j[met]] = True
            i[met] += 1
            j[met] += 1
            open_ = open_[a != b]
        probe = np.where(run == length, probe * 2, 1)
        going = i < stop
        i, j, stop, probe = i[going], j[going], stop[going], probe[going]
    return cut_a, cut_b


def _ends(sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes[ids])


def linked_pairs(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all tokens that overlap, as one array per side, in text order."""
    size = int(ends_a[-1]) + 1 if len(ends_a) else 1
    in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
    in_a[ends_a] = in_b[ends_b] = True
    # Between two neighbouring ends of either side lies the overlap of exactly one pair.
    at = np.flatnonzero(in_a | in_b)
    return tuple(np.cumsum(ends[at]) - ends[at] for ends in (in_a, in_b))


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a << 32) | b


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        first = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK_CHARS or i == len(texts) - 1:
                yield batch.column(0).slice(first, i + 1 - first), texts[first:i + 1]
                first, size = i + 1, 0


def _group_digests(vocabulary: Vocabulary, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray,
                   bounds: np.ndarray) -> list[str]:
    """Per text the digest of its written groups; ``bounds`` are offsets into all tokens of both sides."""
    before_b = np.concatenate([[0], np.flatnonzero(cut_b) + 1])
    before_a = np.flatnonzero(cut_a) + 1
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[np.cumsum(cut_a) - cut_a]] = 2 * a + cut_a
    order[np.arange(len(b)) + before_a[np.cumsum(cut_b) - cut_b]] = 2 * (b + len(vocabulary.sizes[0])) + cut_b
    chosen = vocabulary.written.take(pa.array(order))
    data, starts = chosen.buffers()[2], np.frombuffer(chosen.buffers()[1], np.int64)
    text = memoryview(data) if data is not None else b""
    return [hashlib.sha256(text[starts[s]:starts[e] - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:])]


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its tokens by both tokenizers, their groups and their links.

    ``byte_level_path`` names a byte-level BPE file (JSON) whose ids follow its merge
    order, ``pieces_path`` a sentencepiece model; both encode a space and the text.
    Columns: the id, ``n_a``, ``n_b``, ``n_groups`` (stretches between offsets
    where both end a token), ``n_links`` (overlapping token pairs), ``n_best`` (links
    whose pair is its second id's most frequent one in all documents), ``count_sum``
    (the links' pair counts, added up) and ``groups_sha256``.  A text that is NULL or
    empty, or that a tokenizer does not give back byte by byte, has no tokens: zeros
    and an empty digest.  Rows with the same id each have a result; other columns
    play no part.  The tokenizer files are read here and sent to the tasks.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(*files)
        row, held, holding = TaskContext.get().partitionId() << 33, [], 0
        names = ["id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "first", "second", "times", "pairs", "counts"]
        ids_b, longs, ints = len(vocabulary.sizes[1]), pa.list_(pa.int64()), pa.list_(pa.int32())

        def counts() -> Iterator[pa.RecordBatch]:
            keys, times = _added_up(held)
            for s in range(0, len(keys), _COUNT_ROW):
                part = [pa.array([values[s:s + _COUNT_ROW]], longs) for values in (keys, times)]
                nulls = [pa.nulls(1, t) for t in (id_type, *[pa.int64()] * 4, pa.string(), ints, ints, ints)]
                yield pa.RecordBatch.from_arrays([*nulls, *part], names)

        for ids, texts in _text_blocks(batches):
            id_type = ids.type
            sides = vocabulary.encode(texts)
            a, b = (np.concatenate(side) for side in sides)
            ends = [_ends(sizes, side) for sizes, side in zip(vocabulary.sizes, (a, b))]
            cut_a, cut_b = common_ends(*ends)
            bound_a, bound_b = (np.concatenate([[0], np.cumsum([len(t) for t in side])]) for side in sides)
            groups = np.diff(np.concatenate([[0], np.cumsum(cut_a)])[bound_a])
            digests = _group_digests(vocabulary, a, b, cut_a, cut_b, bound_a + bound_b)
            at_a, at_b = linked_pairs(*ends)
            # Pairs are kept once per text, with how often they are linked in it.
            pair = (np.repeat(np.arange(len(texts)), np.diff(bound_a))[at_a] * len(vocabulary.sizes[0]) + a[at_a]) * ids_b + b[at_b]
            pair, times = np.unique(pair, return_counts=True)
            text, pair = np.divmod(pair, len(vocabulary.sizes[0]) * ids_b)
            bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            first, second = np.divmod(pair, ids_b)
            held.append(_added_up([(_pair_key(first, second), times)]))
            keys = held[-1][0]
            holding += len(keys)
            if holding > HELD_PAIRS:
                held[:] = [_added_up(held)]
                holding = len(held[0][0])
                if holding > HELD_PAIRS / 2:
                    yield from counts()
                    held.clear()
                    holding = 0
            n = len(texts)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.arange(row, row + n)), pa.array(np.diff(bound_a)), pa.array(np.diff(bound_b)), pa.array(groups),
                pa.array(digests), *(pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (first, second, times)),
                pa.nulls(n, longs), pa.nulls(n, longs)], names)
            row += n
        if held:
            yield from counts()

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    fields = "row long, n_a long, n_b long, n_groups long, groups_sha256 string, first array<int>, second array<int>, " \
             "times array<int>, pairs array<long>, counts array<long>"
    tokens, _ = stage(spark, source.mapInArrow(tokenize, StructType(with_id(source, "id", fields).fields)), "tokens")

    counted = tokens.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "counts"))) \
        .groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("count"))
    counted, _ = stage(spark, counted, "pairs")
    second = F.expr("pair & 4294967295")
    most = counted.groupBy(second.alias("second")).agg(F.max("count").alias("most"))  # one row per id of the vocabulary
    rated = counted.withColumn("second", second).join(F.broadcast(most), "second") \
        .select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    if counted.count() <= BROADCAST_PAIRS:
        rated = F.broadcast(rated)

    texts = tokens.where("pairs is null")
    links = texts.select("row", F.inline(F.arrays_zip("first", "second", "times"))) \
        .select("row", "times", F.expr("shiftleft(bigint(first), 32) | second").alias("pair"))
    sums = links.join(rated, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return texts.select("id", "row", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"), "groups_sha256") \
        .join(sums, "row", "left").select(
            F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
            F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
