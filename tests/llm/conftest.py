import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of so many words from a small invented language."""
    def write(seed, count, syllables=("ka", "to", "mi", "ren", "sol", "vu", "pa", "lim")):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))
    return write
