"""Personal data in whole texts: strict patterns, completed by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
valid as written.  A skip-chain conditional random field then labels the other
tokens with digits or an ``@``: neighbours and repeated or similar tokens
anywhere in the document share potentials, and loopy message passing carries the
label of a recognized number to its other, less regular mentions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormlake.llm.text import with_id

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits or an ``@`` that the field is fitted on.
SAMPLE_DOCUMENTS = 2_000
#: The field adds a span if its kind is at least this probable.
CONFIDENCE = 0.9
ROUNDS = 12
#: Log-potential with which similar tokens share a kind before any example is seen;
#: repetitions are rare, and a sample may hold none.
AGREEMENT = 12.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits that fails at its start fails everywhere, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: A word with a digit or an ``@``; only its start is tried, so an unbroken text costs linear time.
_TOKEN = re.compile(r"(?<!\S)[^\s@0-9]*[@0-9]\S*")
#: A part of a number written in groups, and what stands between two parts.
_GROUP = re.compile(r"\+?[0-9][0-9()./-]*")
_GAP = re.compile(r"\)?[ \u00a0]\(?")
#: The longest address, and a letter after a digit, which no number has.
LONGEST = 254
_LETTER_AFTER_DIGIT = re.compile(r"[0-9][^A-Za-z]*[A-Za-z]")
#: Digits of a number that can be recognized again, and of the longest one.
LEAST_DIGITS, MOST_DIGITS = 7, 19

Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; every ``@`` is looked at once, so long runs cost linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Valid matches as (start, end, kind number) in code points, by start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(value := part.lstrip("0")) < 4 and int(value or 0) <= 255 for part in m.group().split("."))]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match.group())
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*match.span(), 2))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class TokenGraph:
    """Tokens of some documents that may be personal data, with their chain and skip edges."""

    document: list[int] = field(default_factory=list)
    span: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[float]] = field(default_factory=list)
    #: The kind of the pattern match that covers the token plus 1, else 0.
    matched: list[int] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add(self, document: int, text: str, spans: list[Span]) -> None:
        """Add a document's tokens; each is linked to the next one and to the next like it."""
        latest: dict[str, int] = {}
        before = -1
        for start, end, matched in _candidates(text, spans):
            core = text[start:end]
            node = len(self.document)
            self.document.append(document)
            self.span.append((start, end))
            self.features.append(_shape(core, text[max(0, start - 12):start]))
            self.matched.append(matched)
            if before >= 0:
                self.chain.append((before, node))
            before = node
            for key in _keys(core):
                if key in latest:
                    self.skip.append((latest[key], node))
                latest[key] = node


def _candidates(text: str, spans: list[Span]) -> Iterator[Span]:
    """Tokens with digits or an ``@`` as (start, end, kind of the covering match plus 1, else 0).

    The tokens of one match are one candidate, and so are the groups of a number.
    """
    covering = iter(sorted((b, a, kind) for a, b, kind in spans))
    cover, last = next(covering, None), None
    numbers = [_NOT_DIGIT.sub("", text[a:b]) for a, b, kind in spans if KINDS[kind] in ("card", "phone")]
    known = {n[k:] for n in numbers for k in range(len(n) - LEAST_DIGITS + 1)}
    run: list[tuple[int, int]] = []
    for match in _TOKEN.finditer(text):
        token = match.group().rstrip(".,;:!?)]}>\"'")
        end = match.start() + len(token)
        start = end - len(token.lstrip("([{<\"'"))
        while cover and cover[0] <= start:
            cover = next(covering, None)
        inside = cover if cover and cover[1] < end else None
        if last and inside != last[1]:
            yield last[0][0], last[0][1], last[1][2] + 1
            last = None
        joins = not inside and _GROUP.fullmatch(text, start, end)
        if run and not (joins and _GAP.fullmatch(text, run[-1][1], start)):
            yield from _numbers(text, run, known)
            run = []
        if inside:
            last = (last[0][0] if last else start, end), inside
        elif joins:
            run.append((start, end))
        else:
            yield start, end, 0
    if last:
        yield last[0][0], last[0][1], last[1][2] + 1
    yield from _numbers(text, run, known)


def _numbers(text: str, run: list[tuple[int, int]], known: set[str]) -> Iterator[Span]:
    """Neighbouring digit groups joined to numbers.

    Groups that repeat the end of a known number are one, whatever stands beside
    them; else the run is one number if it has as many digits as one can have.
    """
    groups = [_NOT_DIGIT.sub("", text[a:b]) for a, b in run]
    parts, at, repeats = [], 0, False
    while at < len(run):
        digits, upto = "", at + 1
        for k in range(at, len(run)):
            digits += groups[k]
            if len(digits) > MOST_DIGITS:
                break
            if digits in known or digits.lstrip("0") in known:
                upto, repeats = k + 1, True
        parts.append((run[at][0], run[upto - 1][1], 0))
        at = upto
    if run and not repeats and LEAST_DIGITS <= sum(map(len, groups)) <= MOST_DIGITS:
        parts = [(run[0][0], run[-1][1], 0)]
    yield from parts


def _can_be_personal(token: str) -> bool:
    """Whether a token that no pattern matches can be an address or a number at all."""
    if len(token) > LONGEST:
        return False
    return "@" in token or sum(map(str.isdigit, token)) <= MOST_DIGITS and not _LETTER_AFTER_DIGIT.search(token)


def _keys(token: str) -> set[str]:
    """What similar tokens have in common: the last digits, or an address's name."""
    if "@" in token:
        return {token.partition("@")[0].lower()}
    digits = _NOT_DIGIT.sub("", token)
    return {digits[-LEAST_DIGITS:], token} if len(digits) >= LEAST_DIGITS else set()


def _shape(token: str, before: str) -> list[float]:
    digits = sum(map(str.isdigit, token))
    name, _, domain = token.partition("@")
    return [1.0, "@" in token, bool(name) and "." in domain, token.startswith("+"), digits / max(1, len(token)),
            min(digits, 20) / 10, digits >= 7, 9 <= digits <= 15, 12 <= digits <= 19, token.count(".") == 3,
            min(token.count("."), 4) / 4, min(token.count("-"), 4) / 4, any(map(str.isalpha, token)),
            min(len(token), 40) / 20, before.rstrip().endswith(":"), before.rstrip()[-1:].isdigit()]


@dataclass
class SkipChainField:
    """Log-potentials of single tokens, of neighbours and of similar tokens; label 0 is none."""

    nodes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph, rounds: int = ROUNDS) -> np.ndarray:
        """Label probabilities by loopy belief propagation; pattern matches keep their kind."""
        labels = len(KINDS) + 1
        alone = np.array(graph.features, float).reshape(-1, len(self.nodes)) @ self.nodes
        matched = np.array(graph.matched, int)
        fixed = matched > 0
        alone[fixed] = -50.0
        alone[fixed, matched[fixed]] = 0.0
        edges = np.array(graph.chain + graph.skip, int).reshape(-1, 2)
        moves = np.exp(np.concatenate([np.broadcast_to(self.chain, (len(graph.chain), labels, labels)),
                                       np.broadcast_to(self.skip, (len(graph.skip), labels, labels))]))
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        moves = np.concatenate([moves, moves.transpose(0, 2, 1)])
        messages = np.zeros((len(source), labels))
        opposite = np.roll(np.arange(len(source)), len(edges))
        for _ in range(rounds if len(edges) else 0):
            belief = alone + _sum_by(target, messages, len(alone))
            out = belief[source] - messages[opposite]
            out = np.log(np.einsum("es,est->et", np.exp(out - out.max(axis=1, keepdims=True)), moves))
            messages = 0.5 * messages + 0.5 * (out - out.max(axis=1, keepdims=True))
        belief = alone + _sum_by(target, messages, len(alone))
        belief = np.exp(belief - belief.max(axis=1, keepdims=True)) if len(belief) else belief
        return belief / belief.sum(axis=1, keepdims=True)


def _sum_by(where: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(where, values[:, k], size) for k in range(values.shape[1])], axis=1)


def fit(texts: list[str], steps: int = 300, rate: float = 0.5) -> SkipChainField:
    """Fit the field by pseudo-likelihood: each token's label given those of its neighbours.

    The labels are the pattern matches, so that the field learns which shapes,
    neighbours and repetitions go with each kind.
    """
    graph, labels = TokenGraph(), len(KINDS) + 1
    for i, text in enumerate(texts):
        graph.add(i, text, pattern_spans(text))
    width = len(_shape("", ""))
    gold = np.eye(labels)[np.array(graph.matched, int)]

    def around(edges: list[tuple[int, int]]) -> np.ndarray:
        a, b = np.array(edges, int).reshape(-1, 2).T
        return _sum_by(np.concatenate([a, b]), gold[np.concatenate([b, a])], len(gold))

    inputs = np.hstack([np.array(graph.features, float).reshape(-1, width), around(graph.chain), around(graph.skip)])
    prior = np.zeros((inputs.shape[1], labels))
    prior[width + labels + 1:, 1:] = AGREEMENT * np.eye(labels - 1)
    weights, squares = prior.copy(), np.full_like(prior, 1e-6)
    for _ in range(steps if len(gold) else 0):
        scores = inputs @ weights
        guess = np.exp(scores - scores.max(axis=1, keepdims=True))
        change = inputs.T @ (gold - guess / guess.sum(axis=1, keepdims=True)) / len(gold) - 1e-3 * (weights - prior)
        squares += change ** 2
        weights += rate * change / np.sqrt(squares)
    chain, skip = weights[width:width + labels], weights[width + labels:]
    return SkipChainField(weights[:width], (chain + chain.T) / 2, (skip + skip.T) / 2)


def learn(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Fit the field on at most ``documents`` texts with digits or an ``@``, chosen by hash."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[@0-9]"))
    share = 1.5 * documents / max(1, texts.count())
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    rows = texts.withColumn("order", order).where(F.col("order") < share * float(1 << 40)) \
        .dropDuplicates(["order"]).collect()
    return fit([text for _, text in sorted((r.order, r.text) for r in rows)[:documents]])


def all_spans(texts: list[str], model: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """Per text its pattern matches, and these with what the field adds outside them."""
    graph, found = TokenGraph(), []
    for i, text in enumerate(texts):
        spans = pattern_spans(text)
        found.append((spans, list(spans)))
        graph.add(i, text, spans)
    if not all(graph.matched):
        chances = model.marginals(graph)[:, 1:]
        for node in np.flatnonzero((np.array(graph.matched) == 0) & (chances.max(axis=1) >= CONFIDENCE)):
            (start, end), (spans, more) = graph.span[node], found[graph.document[node]]
            if _can_be_personal(texts[graph.document[node]][start:end]) and not any(a < end and start < b for a, b, _ in spans):
                more.append((start, end, int(chances[node].argmax())))
    return [(spans, sorted(more, key=lambda s: (s[0], s[2]))) for spans, more in found]


def find_personal_data(docs: DataFrame, model: SkipChainField, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row: the id, ``matches`` and ``spans``, arrays of (kind, start, end).

    ``matches`` are the pattern matches and ``spans`` adds those of the field.
    Offsets are code points, ends exclusive.  A null or empty text has none.
    """
    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": a, "end": b} for a, b, kind in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = all_spans([t or "" for t in part.column(1).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([listed(a) for a, _ in found], kind),
                    pa.array([listed(b) for _, b in found], kind)], [id_col, "matches", "spans"])

    span = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(id_col, F.col(text_col).cast("string")) \
        .mapInArrow(run, with_id(docs, id_col, f"matches {span}, spans {span}"))
