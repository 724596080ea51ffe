"""Small made-up documents with the odd cases that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

from rivulet.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["th", "er", "on", "an", "é", "ß", "in"], k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", ",", ".", ".\n"]) for _ in range(n))
    long, shared = prose(30_000), prose(80).replace("\n", " ")
    own = [long, prose(200), "", None, " ", "one", "two words", "tabs\tand  runs\n\n of \r\n space ", "a<|endoftext|>b it's İ Σ 日本 12345 é"]
    own += [f"{prose(60)}\n{shared}\n{prose(20)}" for _ in range(4)]
    near = prose(400).split(" ")
    own += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in (50, 200, 390)] + [prose(50)] * 2
    rows = list(enumerate(own))
    return rows + [rows[1], (None, "no id"), (5, "a second text of five")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """With columns named like those that operators add."""
    rows = [(d, t, "x", 1.5) for d, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, n double").repartition(3)
