import re

import pytest

from stormlake.llm.components import connected_components
from stormlake.llm.near_duplicates import near_duplicates
from stormlake.llm.vector_duplicates import vector_duplicates


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found, _ = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == components(range(140), links[:-1]) | {} \
        or dict(found.collect()) == {k: v for k, v in components(range(140), links[:-1]).items() if k <= 40 or k >= 100}


def test_no_links_give_no_components(spark):
    found, _ = connected_components(spark, spark.createDataFrame([], "a long, b long"))
    assert found.count() == 0


def test_documents_match_brute_force(spark, prose):
    rows = []
    for group in range(12):
        words = prose(group, 60).split()
        for copy in range(6):  # each copy differs from the first in more words
            changed = [f"new{copy}" if i < copy and copy > 1 else w for i, w in enumerate(words)]
            rows.append((group * 10 + copy, " ".join(changed)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two  WORDS"), (905, "lone"),
             (906, prose(99, 30_000)), (907, prose(99, 30_000) + " end")]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} \
        == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_repeated_and_null_ids_and_empty_tables(spark, prose):
    text = prose(1, 40)
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "alone here")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(spark, docs).collect()) \
        == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]
    assert near_duplicates(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4, 4096])
def test_vectors_match_brute_force(spark, block):
    base = [(1.0, 0.0, 0.2), (0.0, 1.0, 0.1), (0.3, 0.3, 1.0)]
    rows = [(i, [x + 0.05 * ((i * 7 + k) % 5) for k, x in enumerate(base[i % 3])]) for i in range(30)]
    rows += [(50, rows[4][1]), (51, rows[4][1])]
    odd = [(60, None), (61, []), (62, [0.0, 0.0, 0.0]), (63, [1.0, None, 0.0]), (64, [float("nan"), 1.0, 0.0]),
           (65, [float("inf"), 1.0, 0.0])]

    def cosine(a, b):
        dot = lambda x, y: sum(p * q for p, q in zip(x, y))
        return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5

    linked = [(a, b) for a, x in rows for b, y in rows if a < b and cosine(x, y) >= 0.95]
    expected = components([i for i, _ in rows + odd], linked)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_duplicates(spark, table, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(i in pair for pair in linked), expected[i], expected[i] == i) for i, _ in rows + odd}
    assert vector_duplicates(spark, table.limit(0), block=block).count() == 0


def test_short_texts_in_a_crowded_bucket_keep_every_link(spark):
    """All share one phrase; those with one word more are exactly at the threshold to the phrase alone."""
    phrase = " ".join(f"w8_{i}" for i in range(7))
    rows = [(i, f"{phrase} a{i} b{i}") for i in range(1, 501)] + [(1000, phrase)] + [(2000 + i, f"{phrase} c{i}") for i in range(150)]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 1000 if i >= 1000 else i for i, _ in rows}
