import random

import pytest

# Words and texts here are made up for the tests.
WORDS = "river stone lamp green quick table cloud paper north seven garden window silver bread music".split()


@pytest.fixture
def prose():
    rng = random.Random(3)

    def write(n_words, words=WORDS):
        return " ".join(rng.choice(words) for _ in range(n_words))

    return write
