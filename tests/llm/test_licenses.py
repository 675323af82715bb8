"""License phrases equal a plain search; notices are found with changes."""

import random
import re

from stormlake.llm.licenses import NOTICES, PHRASES, SEPARATORS, scan_licenses

A_TO_Z = str.maketrans({chr(i): chr(i + 32) for i in range(ord("A"), ord("Z") + 1)})


def plain(text):
    words = [w for w in re.split(SEPARATORS, (text or "").translate(A_TO_Z)) if w]
    found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
             if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["GNU", "general", "Public", "license", "apache", "cc", "by", "MIT", "cc-by", "x", "É", "CC\u0085BY", "İ", "\x00", "-", "by\n", "KelvinK"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\t", ""]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "  ", "cc", "by cc", "cc by " * 20_000, "gnu general public", "word"]
    docs = spark.createDataFrame([(i % 300, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, row string, votes int")
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()), key=str)
    assert got == sorted(((i % 300, *plain(t)) for i, t in enumerate(texts)), key=str)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_with_changes_and_not_in_pieces(spark, prose):
    notice = next(text for text, label in NOTICES.items() if label == "isc").split()
    changed = notice[:6] + ["really"] + notice[6:12] + notice[13:]
    texts = {1: [" ".join(changed)], 2: [prose(1, 300), " ".join(notice).upper(), prose(2, 300)], 3: notice[::-1], 4: notice[:8],
             5: ["Licensed under CC BY-NC 4.0"], 6: ["licensed under CC BY 4.0"]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.base_labels) for r in scan_licenses(docs).collect()}
    assert got == {1: ("isc", ""), 2: ("isc", ""), 3: ("", ""), 4: ("", ""), 5: ("cc-by,cc-by-nc", "cc-by"), 6: ("cc-by", "cc-by")}
    assert all(0 <= r.score <= 1 for r in scan_licenses(docs).collect())
