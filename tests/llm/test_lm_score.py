import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormlake.llm import lm_score
from stormlake.llm.text import text_blocks

TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[^ \t-\rA-Za-z0-9\x80-\U0010FFFF]+")


def brute_force(rows):
    """Each text's two mean losses, from plain counts that leave the judged token out."""
    split = {i: TOKEN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for i, text, _ in rows}
    trusted = {i for i, _, t in rows if t}
    everything = Counter(t for found in split.values() for t in found)
    hashes = {}
    for token in everything:
        (_, texts), = text_blocks(pa.array([token]))
        (key,), (ending,), _ = lm_score.tokens(texts)
        hashes[token] = int(key), int(ending)
    own = set(sorted(everything, key=lambda t: (-everything[t], hashes[t][0]))[:lm_score.OWN_CLASSES])
    group = {t: t if t in own else hashes[t][1] for t in everything}
    sizes = Counter(group.values())
    losses = {}
    for name, members in (("target", trusted), ("background", set(split))):
        words, classes, pairs, before = Counter(), Counter(), Counter(), Counter()
        for i in members:
            for a, b in zip([None, *split[i]], split[i]):
                words[b] += 1
                classes[group[b]] += 1
                pairs[group.get(a), group[b]] += 1
                before[group.get(a)] += 1
        for i, found in split.items():
            out, total = int(i in members), sum(words.values())
            for a, b in zip([None, *found], found):
                x, y = group.get(a), group[b]
                share = (classes[y] - out + lm_score.CLASS_COUNT) / (total - out + lm_score.CLASS_COUNT * lm_score.CLASSES)
                ahead = (pairs[x, y] - out + lm_score.CONTEXT_COUNT * share) / (before[x] - out + lm_score.CONTEXT_COUNT)
                inside = 1 if b in own else (words[b] - out + lm_score.TOKEN_COUNT) / (classes[y] - out + lm_score.TOKEN_COUNT * sizes[y])
                losses[i, name] = losses.get((i, name), 0) - math.log(ahead * inside) / len(found)
    return losses


@pytest.mark.parametrize("frequent_share", [0.0, 0.002, 1.0])
def test_losses_equal_plain_counting(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(lm_score, "FREQUENT_SHARE", frequent_share)  # in memory, in part, or all joined
    draw = random.Random(5)
    vocabulary = [a + b + c for a in ("ka", "É", "zum", "x1") for b in "aeiou" for c in "bcdfghjklmnpqrstvwxyz"] + ["|", "##", "."]
    rows = [(i, draw.choice(" \n").join(draw.choices(vocabulary, k=draw.randrange(1, 60))), draw.choice([True, False, None]))
            for i in range(60)]
    rows += [(60, None, True), (61, "", False), (62, "KAab...kaab", True), (63, rows[3][1], True)]
    found = lm_score.score(spark.createDataFrame(rows, "doc_id long, text string, trusted boolean"), F.col("trusted")).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.target_loss is None) == (r.doc_id in (60, 61))
        if r.target_loss is not None:
            assert np.allclose([r.target_loss, r.background_loss], [expected[r.doc_id, m] for m in lm_score.MODELS], atol=1e-7)


def test_symbols_are_tokens_of_their_own():
    (_, texts), = text_blocks(pa.array(["ab$$$ cd", "", "cd|", "$$$"]))
    token, _, first = lm_score.tokens(texts)
    assert list(first) == [0, 3, 3, 5, 6] and token[1] == token[5] and token[2] == token[3]
