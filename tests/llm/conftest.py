"""Small document tables made up for these tests, with odd rows."""

from __future__ import annotations

import random

import pytest

WORDS = ("river stone amber walk quiet meadow lantern copper sail winter orchard violet thunder paper mirror saddle "
         "garden needle harbour feather marble candle forest pepper ribbon castle island velvet morning silver").split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words in lines of about twelve words."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "er", ","]) + str(rng.randrange(40)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


def edited(text: str, seed: int, n: int) -> str:
    """``text`` with ``n`` words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for at in rng.sample(range(len(words)), n):
        words[at] = f"changed{seed}x{at}"
    return " ".join(words)


DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, null and empty texts, repeated rows, a null id, a very long text, wide gaps, non-ASCII."""
    texts = {i: prose(i, 30 + 7 * i) for i in range(1, 21)}
    texts |= {30: texts[5], 31: texts[5], 32: edited(texts[9], 1, 3), 33: edited(texts[9], 2, 3), 34: edited(texts[20], 3, 2)}
    texts |= {40: None, 41: None, 42: "", 43: " \n\t ", 44: "one", 45: "one two", 46: "One  two\n\n three ", 47: prose(77, 30_000)}
    texts |= {48: "Été über naïve 你好 \U0001f600 " * 20, 49: "￿ odd 　 gap  \r\n x", 50: texts[7] + "\n" + texts[11]}
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t), "x", "y") for i, t in texts.items()]
    return rows + [rows[3], rows[24], (None, texts[6], None, None, None, None, None), (60, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
