"""Words and shingles of whole text columns, computed on Arrow buffers.

Texts are read as UTF-8 bytes in place: no Python object is made per document
or word.  A word is a run of bytes outside a separator set, with A-Z
lower-cased; separators are ASCII, so multi-byte characters never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes that separate words: space and the five ASCII control spaces.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Text bytes handled at once, so that a worker's arrays stay small.
BLOCK_BYTES = 1 << 20

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


#: One random 64-bit value per byte.
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=_U) * _ODD)


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


LOWER = _lower_table()


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    data = LOWER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data[accented] += 0x20
    return data


class Texts:
    """Some documents' bytes, one after the other; ``bounds`` has one offset more than rows."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column in runs of whole texts of about ``block_bytes``, each with its first row.

    A null text is empty; a text longer than a block makes a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words(texts: Texts, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the index of its first word (one entry more)."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[texts.data]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(inside))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[inner] = inside[inner]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, _U)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes, whatever its place in the text."""
    size = len(texts.data)
    sums = np.zeros(size + 1, _U)
    np.cumsum(_BYTE_VALUES[LOWER[texts.data]] * _powers(_BASE, size), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size + 1)[starts])


def shingle_hashes(hashes: np.ndarray, first_word: np.ndarray, length: int = 5) \
        -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words, and per text the index of its first one.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(first_word)
    shingles = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(len(counts)), shingles)
    start = first_word[text] + np.arange(first[-1]) - first[text]
    end = first_word[text + 1]
    out = np.minimum(counts, length)[text].astype(_U)
    factors = mix64(np.arange(1, length + 1, dtype=_U) * _ODD) | _U(1)
    for k in range(length):
        at = start + k
        if len(hashes):
            out += np.where(at < end, hashes[np.minimum(at, len(hashes) - 1)], _U(0)) * factors[k]
    return mix64(out), first


def shingle_sets(texts: Texts, length: int = 5, separators: bytes = SPACES) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles."""
    starts, ends, first_word = words(texts, separators)
    hashes, first = shingle_hashes(word_hashes(texts, starts, ends), first_word, length)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def with_id(docs: DataFrame, id_col: str, fields: str) -> StructType:
    """A result schema: the id column as it is in ``docs``, then ``fields`` in DDL."""
    return StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(fields)])
