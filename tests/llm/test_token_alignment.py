"""Aligned tokens equal a plain walk over both tokenizations."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from stormlake.llm import token_alignment
from stormlake.llm.token_alignment import align_tokens, byte_letters, common_ends, linked_pairs

FOLDER = os.environ.get("TOKENIZER_DIR")
ends = st.sets(st.integers(1, 400), min_size=1, max_size=300)


@settings(max_examples=200, deadline=None)
@given(ends, ends)
def test_common_ends_and_links_of_random_cuts(a, b):
    a, b = (np.array(sorted(x | {401})) for x in (a, b))
    cut_a, cut_b = common_ends(a, b)
    assert set(a[cut_a]) == set(b[cut_b]) == set(a) & set(b)
    starts_a, starts_b = (np.concatenate([[0], x[:-1]]) for x in (a, b))
    overlapping = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]
    assert list(zip(*linked_pairs(a, b))) == overlapping


def plain(texts):
    """The expected rows, token by token."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters, found, counts = byte_letters(), [], Counter()
    for text in texts:
        ids_a, ids_b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in ids_b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append(None)
            continue
        owner_a, owner_b = ([n for n, token in enumerate(side) for _ in token] for side in (bytes_a, bytes_b))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, i, j, size_a, size_b = [], [], [], 0, 0
        rest = list(zip(ids_b, map(len, bytes_b)))
        for token, size in zip(ids_a, map(len, bytes_a)):
            i.append(str(token))
            size_a += size
            while rest and size_b + rest[0][1] <= size_a:
                j.append(str(rest[0][0]))
                size_b += rest.pop(0)[1]
            if size_a == size_b:
                groups.append(",".join(i) + "|" + ",".join(j))
                i, j = [], []
        pairs = [(ids_a[x], ids_b[y]) for x, y in links]
        counts.update(pairs)
        found.append((len(ids_a), len(ids_b), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (*f[:3], len(f[3]), sum(counts[p] == most[p[1]] for p in f[3]),
                                                     sum(counts[p] for p in f[3]), f[4]) for f in found]


@pytest.mark.skipif(not FOLDER, reason="no tokenizer files")
@pytest.mark.parametrize("broadcast", [token_alignment.BROADCAST_PAIRS, 0])
def test_rows_equal_a_plain_walk(spark, prose, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    texts = [prose(i, 5 + 40 * i) for i in range(8)] + [
        None, "", " ", "  two  spaces ", "<|endoftext|> </s> <s>", "naïve café 漢字 🎉\n\ttabs", "▁", "a\u0000b", "x" * 3000, "same", "same", "\r\n", "ﬁ ½"]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = align_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect()
    assert Counter(map(tuple, got)) == Counter((i // 2, *row) for i, row in enumerate(plain(texts)))


@pytest.mark.skipif(not FOLDER, reason="no tokenizer files")
def test_long_unbroken_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab" * 100_000), (2, " " * 300_000), (3, "漢" * 50_000)], "doc_id long, text string")
    paths = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    assert {r.doc_id: r.n_groups > 0 for r in align_tokens(docs, *paths).collect()}[1]
    assert align_tokens(docs.limit(0), *paths).count() == 0
