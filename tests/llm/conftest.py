"""Small made-up corpora with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, row string, hash string"


def sentence(generator: random.Random, words: int) -> list[str]:
    """Made-up words, a few of them frequent."""
    return [f"w{min(generator.randrange(400), generator.randrange(400))}" for _ in range(words)]


@pytest.fixture(scope="session")
def corpus():
    """doc_id -> text: copies, near copies, short, empty, null, very long and non-English texts."""
    generator = random.Random(11)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "two words"}
    base = sentence(generator, 120)
    for doc in range(10, 40):
        near = list(base)
        for _ in range(doc % 7):
            near[generator.randrange(120)] = f"edit{doc}"
        texts[doc] = " ".join(near[:60]) + "\n" + " ".join(near[60:])
    for doc in range(40, 80):
        texts[doc] = "\n".join(" ".join(sentence(generator, 15)) for _ in range(generator.randrange(1, 9)))
    texts[80] = " ".join(sentence(generator, 20_000))
    texts[81] = "Überall  größere   Straßen, 中文 text <|endoftext|> don't ½ 'S\n\n\n  end "
    texts[82] = texts[81]
    return texts


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(doc, text, "x", None) for doc, text in corpus.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
