import random

import pytest

# Words and texts made up for these tests.
WORDS = "the of river stone 12 é ñu lamp quiet, green. market under signal copper Window".split(" ")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(n))


def odd_texts() -> list[tuple]:
    """Copies, near copies, repeated rows and ids, ties, null and empty texts, and one long text."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    base = prose(rng, 150).split(" ")
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[1] + "\n" + texts[2], "", None, "  \n", "a", "ab " * 300, "é" * 130, prose(rng, 20_000)]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (rows[4][0], "another text under a known id"), (None, texts[5]), (None, None)]


@pytest.fixture(scope="session")
def texts(spark):
    # A column whose name operators use themselves must not disturb them.
    rows = [(i, t, f"site{(i or 0) % 2}", k) for k, (i, t) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long").coalesce(3)


@pytest.fixture
def no_texts(texts):
    return texts.limit(0)
