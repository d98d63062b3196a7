"""Made-up documents with every odd case: nulls, empty and repeated texts, and columns whose
names the operators use themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, text_key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base, shared = prose(1, 200), prose(2, 90)
    near = base.split()
    near[100] = "changed"
    return [base, base, " ".join(near), prose(3, 150) + "\n" + shared, shared + " " + prose(4, 120), None, "", "  \n\t ",
            "one two", "One  two", "!!!", "é " * 300, prose(5, 3000), *[prose(100 + i, 80) for i in range(30)]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", "b", None][i % 4], 1, 2, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[20], None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
