"""Made-up documents: ordinary, copied, edited and odd ones."""

from __future__ import annotations

import random

import pytest

from gurney.session import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, quality string, document string"


def sentence(rng: random.Random, n: int) -> str:
    """``n`` invented words."""
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "sul", "ke", "vo"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(15, 120)) for _ in range(60)]
    shared = sentence(rng, 60)
    texts += [texts[i] for i in (0, 0, 1)]
    for i in range(12):
        words = texts[i % 4 + 10].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 20)}" for _ in range(6)]
    texts += [None, None, "", " \n\t ", "one", "Two words", "ab " * 400, "x" * 3000, "y" * 199, "\n".join([sentence(rng, 12)] * 5), "ünï #*$ <|endoftext|> É.,;'s 3.14 İ   z"]
    out = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), "kept as it is", "clashes") for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, texts[5], None, None, None, None), (7, "another text with a repeated id", "en", "a", None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    ship_package(spark)
    return spark.createDataFrame([], SCHEMA)
