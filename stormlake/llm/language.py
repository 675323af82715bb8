"""Language of every word and text, by a linear-chain conditional random field.

A word's features are its hashed byte n-grams, its affixes and the word itself
(a learned lexicon); learned transitions join the words to a chain, and the
forward-backward algorithm gives each word's probability of each language, so
that texts which switch between languages are labelled word by word.  Features
are computed on whole blocks of text at once, and chains are cut into pieces of
equal length that advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormlake.llm.text import LOWER, PUNCTUATION, SPACES, Texts, fold_case, text_blocks, with_id, word_hashes, words

#: Documents per language that the model is fitted on, and the words taken from them.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_WORDS = 40_000
FEATURE_BITS = 18
#: Words per piece of a chain; the first word of a piece starts anew.
CHAIN = 64
UNDETERMINED = "und"

SEPARATORS = bytes(sorted({*SPACES, *PUNCTUATION, *b"0123456789"}))
_U = np.uint64


def word_features(texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the given words, and the first feature of each.

    Per word: each run of two and three bytes, the first and last two and three
    bytes marked as affixes, and the whole word.
    """
    lengths = ends - starts
    counts = [np.maximum(lengths - n + 1, 0) for n in (2, 3)]
    per_word = sum(counts) + 5
    first = np.cumsum(per_word) - per_word
    out = np.empty(int(per_word.sum()), np.int64)
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    pairs = data[:-2] << np.uint32(8) | data[1:-1]
    grams = [pairs, pairs << np.uint32(8) | data[2:]]

    def code(gram: np.ndarray, kind: int) -> np.ndarray:
        spread = (gram + np.uint32(kind << 24)) * np.uint32(0x9E3779B1)
        return spread >> np.uint32(32 - FEATURE_BITS)

    # A word's features follow each other: pairs, triples, then affixes and the word.
    begin = first.copy()
    for n, (count, gram) in enumerate(zip(counts, grams)):
        before = np.cumsum(count) - count
        within = np.arange(int(count.sum()))
        out[np.repeat(begin - before, count) + within] = code(gram[np.repeat(starts - before, count) + within], n + 1)
        begin += count
    for n, gram in enumerate(grams):
        width = np.minimum(lengths, n + 2)
        out[begin + 2 * n] = code(gram[starts], 3 + n)
        out[begin + 2 * n + 1] = code(gram[ends - width], 5 + n)
    out[begin + 4] = (hashes >> _U(64 - FEATURE_BITS)).astype(np.int64)
    return out, first


def _read(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case; start, end and hash of each word; the first word of each text."""
    texts = Texts(fold_case(texts.data), texts.bounds)
    starts, ends, first_word = words(texts, SEPARATORS)
    return texts, starts, ends, word_hashes(texts, starts, ends), first_word


@dataclass
class LanguageModel:
    """Learned weights; ``languages`` is sorted, and its places index the other arrays."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray

    def emissions(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A score per word and language: the sum of the weights of the word's features."""
        if not len(first):
            return np.empty((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.weights[features], first)

    def posteriors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and the first word of each text."""
        texts, starts, ends, hashes, first_word = _read(texts)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        scores = self.emissions(*word_features(texts, starts[one], ends[one], hashes[one]))[which]
        chain = _chains(first_word)
        after, _ = _forward_backward(scores, chain, self.transitions, self.start)
        return after, first_word


def _chains(first_word: np.ndarray) -> np.ndarray:
    """Word numbers by place and piece of a chain; -1 after a piece's end."""
    counts = np.diff(first_word)
    pieces = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), pieces)
    begin = first_word[text] + (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * CHAIN
    at = begin + np.arange(CHAIN)[:, None]
    return np.where(at < first_word[text + 1], at, -1)


def _forward_backward(scores: np.ndarray, chain: np.ndarray, transitions: np.ndarray, start: np.ndarray,
                      count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors by word and label and, if wanted, the expected number of each transition."""
    labels = len(start)
    expected = np.zeros((labels, labels), np.float32)
    if not len(scores):
        return np.zeros((0, labels), np.float32), expected
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)[chain]
    move, real = np.exp(transitions).astype(np.float32), (chain >= 0)[:, :, None]
    emit = np.where(real, emit, np.float32(1))
    forward, after = np.empty_like(emit), np.empty_like(emit)
    now = np.exp(start).astype(np.float32) * emit[0]
    for t in range(len(chain)):
        if t:
            now = np.where(real[t], (now @ move) * emit[t], now)
        now = now / now.sum(axis=1, keepdims=True)
        forward[t] = now
    behind = np.ones_like(now)
    for t in range(len(chain) - 1, -1, -1):
        after[t] = forward[t] * behind
        ahead = emit[t] * behind
        if count and t:
            pair = forward[t - 1, :, :, None] * move * ahead[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True))[real[t, :, 0]].sum(axis=0)
        ahead = ahead @ move.T
        behind = np.where(real[t], ahead / ahead.sum(axis=1, keepdims=True), 1)
    out = np.empty((len(scores), labels), np.float32)
    out[chain[real[:, :, 0]]] = after[real[:, :, 0]]
    return out / out.sum(axis=1, keepdims=True), expected


def fit(texts: list[str], langs: list[str], words_per_language: int = SAMPLE_WORDS, epochs: int = 8,
        rate: float = 0.03, batch: int = 64 * CHAIN, seed: int = 0) -> LanguageModel:
    """Fit the field to texts of one language each by stochastic gradient steps.

    The sample is made of runs of ``CHAIN // 4`` words from all over the texts,
    joined in random order, so that chains switch between languages.
    """
    languages = sorted(set(langs))
    size, run = len(languages), CHAIN // 4
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, size), np.float32), np.zeros((size, size)),
                          np.zeros(size))
    rng = np.random.default_rng(seed)
    features, lengths, gold = [], [], []
    for label, language in enumerate(languages):
        own = pa.array([t for t, x in zip(texts, langs) if x == language], pa.string())
        for _, block in text_blocks(own, 1 << 62):
            block, starts, ends, hashes, first_word = _read(block)
            runs = np.concatenate([np.arange(a, b, run) for a, b in zip(first_word[:-1], first_word[1:])])
            runs = np.sort(rng.permutation(runs)[:max(1, words_per_language // run)])
            chosen = (runs[:, None] + np.arange(run)).ravel()
            chosen = chosen[chosen < len(starts)]
            flat, first = word_features(block, starts[chosen], ends[chosen], hashes[chosen])
            features.append(flat)
            lengths.append(np.diff(np.append(first, len(flat))))
            gold.append(np.full(len(chosen), label))
    if not sum(map(len, gold)):
        return model
    flat, lengths, gold = map(np.concatenate, (features, lengths, gold))
    begin = np.cumsum(lengths) - lengths
    squares, moved = np.full_like(model.weights, 1e-3), np.full((size, size), 1e-3)
    pieces = -(-len(gold) // run)
    for _ in range(epochs):
        order = (rng.permutation(pieces)[:, None] * run + np.arange(run)).ravel()
        order = order[order < len(gold)]
        for at in range(0, len(order), batch):
            word = order[at:at + batch]
            truth, width = gold[word], lengths[word]
            first = np.cumsum(width) - width
            used = flat[np.repeat(begin[word] - first, width) + np.arange(int(width.sum()))]
            chain = _chains(np.array([0, len(word)]))
            after, expected = _forward_backward(model.emissions(used, first), chain, model.transitions,
                                                model.start, count=True)
            error = -after
            error[np.arange(len(word)), truth] += 1
            error = np.repeat(error, width, axis=0)
            change = np.stack([np.bincount(used, error[:, k], 1 << FEATURE_BITS) for k in range(size)], axis=1) / batch
            squares += change ** 2
            model.weights += (rate * change / np.sqrt(squares)).astype(np.float32)
            both = (chain[:-1] >= 0) & (chain[1:] >= 0)
            together = np.zeros((size, size))
            np.add.at(together, (truth[chain[:-1][both]], truth[chain[1:][both]]), 1)
            change = (together - expected) / batch
            moved += change ** 2
            model.transitions += rate * change / np.sqrt(moved)
    return model


def _letters(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = (LOWER[texts.data] >= ord("a")) & (LOWER[texts.data] <= ord("z"))
    seen = np.concatenate([[0], np.cumsum(ascii_letter)])
    has = seen[texts.bounds[1:]] > seen[texts.bounds[:-1]]
    for i in np.flatnonzero(~has):
        piece = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
        has[i] = (piece >= 0x80).any() and any(map(str.isalpha, piece.tobytes().decode("utf-8", "ignore")))
    return has


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` labelled texts of each language.

    Texts are chosen by their hash, so the choice does not depend on the order
    of rows, and a repeated text counts once.  Rows without a text or label
    teach nothing.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    # Distinct texts are counted: many copies of one text must not crowd out the others.
    counts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(F.approx_count_distinct(order, 0.02).alias("texts")).collect()}
    if not counts:
        return fit([], [])
    # Half as many again as wanted pass this line, so that enough remain by chance.
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(1.5 * per_language / max(1, n))) for lang, n in counts.items()))
    rows = labelled.withColumn("order", order).where(F.col("order") < share * float(1 << 40)) \
        .dropDuplicates(["lang", "order"]).collect()
    chosen = {lang: sorted((r.order, r.text) for r in rows if r.lang == lang)[:per_language] for lang in counts}
    return fit([text for of in chosen.values() for _, text in of], [lang for lang, of in chosen.items() for _ in of])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id and ``lang_pred``, ``score`` and ``shares``.

    ``shares`` maps each language to its expected share of the text's words;
    ``lang_pred`` has the largest one (the first by name if they tie) and
    ``score`` is that share.  A text that is null or has no letter is ``und``
    with score 0, as is every text if the model knows no language.  The whole
    text counts.
    """
    names = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch.column(1)):
                known = _letters(texts) & bool(names)
                shares = np.zeros((len(texts), max(1, len(names))))
                if names:
                    after, first_word = model.posteriors(texts)
                    sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(after, axis=0, dtype=float)])
                    shares = (sums[first_word[1:]] - sums[first_word[:-1]]) \
                        / np.maximum(np.diff(first_word), 1)[:, None]
                best = shares.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(texts)),
                    pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                    pa.array([list(zip(names, row)) if k else [] for row, k in zip(shares.tolist(), known)],
                             pa.map_(pa.string(), pa.float64())),
                ], [id_col, "lang_pred", "score", "shares"])

    return docs.select(id_col, F.col(text_col).cast("string")) \
        .mapInArrow(run, with_id(docs, id_col, "lang_pred string, score double, shares map<string,double>"))
