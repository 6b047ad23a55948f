"""Small document tables with odd rows, for the corpus operators."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, words: int = 12) -> str:
    return " ".join("".join(rng.choice("aeinorstlu") for _ in range(rng.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: plain ones, copies, near copies, ties, blanks, a null and a very long one."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: "\n".join(sentence(rng) for _ in range(rng.randint(2, 9))) for i in range(40)}
    for i in range(40, 60):  # one or two changed words
        words = out[i % 8].split(" ")
        for _ in range(i % 2 + 1):
            words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    out |= {60 + i: out[3] for i in range(6)}
    out |= {70: None, 71: "", 72: " \n\t ", 73: "one", 74: "one two three", 75: "One two three", 76: "é ²\x1c!",
            77: "\n".join(sentence(rng) for _ in range(3000)), 78: "the the the the the the", 79: "a\n\na\nb"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with an extra column whose name the operators also use."""
    rows = [(i, t, "xx", f"s{i % 3}", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string, n_chars long").repartition(3)
