import re

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from stormlake.llm.text import shingle_sets, text_blocks

texts = st.lists(st.none() | st.text(alphabet="aAbé\n\t  😀", max_size=40), max_size=6)


@given(texts, st.integers(1, 30))
@settings(max_examples=150, deadline=None)
def test_shingle_counts_equal_those_of_plain_word_sets(column, block_bytes):
    expected = []
    for text in column:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        expected.append(len({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}) if words else 0)
    found = [len(s) for _, block in text_blocks(pa.array(column, pa.string()), block_bytes) for s in shingle_sets(block)]
    assert found == expected


def test_repeated_words_in_other_proportions_are_other_shingles():
    a, b = (shingle_sets(t)[0] for _, t in text_blocks(pa.array(["x x x y y", "y y y y x"]), 1))
    assert a[0] != b[0]
