import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A maker of invented prose: the same seed gives the same words."""
    words = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 6)) for i in range(3000)]

    def make(seed, n):
        draws = random.Random(seed)
        return [draws.choice(words) for _ in range(n)]

    return make
