import random

import pytest
from pyspark.sql import functions as F

from stormlake.llm.decontaminate import find_leaks
from stormlake.llm.mixing import mix, source_targets
from stormlake.llm.sharding import assign_shards, lookup_table


def test_leaks_are_found_in_long_texts_and_clean_texts_left_alone(spark, prose):
    items = [(i, prose(1000 + i, n)) for i, n in enumerate((5, 9, 16, 33, 120))] + [(90, None), (91, ""), (92, "four words are few")]
    docs = [(i, prose(i, 8000) + "\n" + text.upper().replace(" ", ", ") + "! " + prose(50 + i, 3000))
            for i, (_, text) in enumerate(items[:5])]
    half = " ".join(items[3][1].split()[:15])
    docs += [(10, prose(77, 5000)), (11, None), (12, ""), (13, half), (14, "four words are few")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for items_per_scan in (20_000, 2):
        found = find_leaks(table, benchmark, items_per_scan=items_per_scan).collect()
        assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [*((i, i, 1.0) for i in range(5)), (14, 92, 1.0)]
    assert find_leaks(table.limit(0), benchmark).count() == find_leaks(table, benchmark.limit(0)).count() == 0


def expected_targets(sizes, weights, most):
    """Share by weight again and again, holding sources at their limit once they exceed it."""
    total, held = sum(sizes.values()), {}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    while True:
        free = [s for s in order if s not in held]
        left = total - sum(held.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return held | share
        held |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([1, 10, 100, 5000]) * rng.randint(1, 9) for i in range(9)} | {None: 40}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    expected = expected_targets(sizes, (5.0, 2.0, 1.0), 3)
    for row in found.collect():
        assert row.target == pytest.approx(expected[row.source])


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 40)) for i in range(3000)] + [(9000, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    result = mix(docs, F.col("size"), key_bins=64)
    found = result.collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 40
        assert len({r.copies for r in own if r.size}) <= 2
    assert sorted(result.collect(), key=str) == sorted(mix(docs.repartition(5), F.col("size"), key_bins=64).collect(), key=str)
    assert mix(docs.limit(0), F.col("size")).count() == 0


def test_better_documents_are_preferred(spark):
    rows = [(i, "a" if i % 10 else "b", 10, 4.0 if i % 2 else 1.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, quality double")
    taken = {r.doc_id for r in mix(docs, F.col("size"), F.col("quality"), weights=(1.0, 1.0)).collect() if r.copies}
    good, poor = (sum(1 for i, s, *_ in rows if s == "a" and i % 2 == k and i in taken) for k in (1, 0))
    assert good > 1.2 * poor


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = lookup_table(names, 10_007)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    fewer = lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * len(table)
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    found = assign_shards(spark, docs, F.col("doc_id"), names, 10_007).collect()
    assert len(found) == 3 and len({r.shard for r in found if r.doc_id}) == 1 and all(r.shard in names for r in found)
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(bad)


def test_short_items_are_found_as_whole_word_sequences(spark, prose):
    items = spark.createDataFrame([(1, "Blue whale"), (2, "forty two"), (3, "whale"), (4, "one two three four"), (5, "")], "item_id long, text string")
    texts = {10: prose(1, 500) + " a BLUE, whale. " + prose(2, 900), 11: "two forty", 12: "one two three five", 13: "x one two three four", 14: None, 15: "whales"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.containment) for r in find_leaks(docs, items).collect()) == [(10, 1, 1.0), (10, 3, 1.0), (13, 4, 1.0)]
