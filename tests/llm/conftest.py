"""Small documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and a column that clashes with results."""
    draw = random.Random(4)
    syllables = ["ta", "ri", "mo", "ne", "lu", "sa", "ke", "do"]

    def prose(words: int) -> str:
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."

    texts = [None, "", " \n\t ", "one", prose(40_000), "x" * 200_000, "é😀 \n\n漢字 текст", *[prose(60) for _ in range(40)]]
    texts += [texts[9], texts[9], texts[10] + " more"]
    rows = [(i, x, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", None, "own") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], rows[12]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(7, 40)], "doc_id bigint, quality int, toxic int")
