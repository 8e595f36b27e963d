"""Fixtures: a local session, and small documents with odd rows.

All texts are made up for these tests, the credentials in them too.
"""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from support import make_session

WORDS = "the of river stone and ledger amber cloud to a müde été niño walks under seven bridges slowly".split()


def sentence(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * (r.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="session")
def spark():
    yield make_session()


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """(doc_id, text): copies, near copies, shared passages, loops, empty, null and long texts."""
    base = sentence(1, 120)
    passage = sentence(2, 45)
    texts = [
        base,
        base,
        base.replace("river", "lake", 1),
        f"{sentence(3, 30)} {passage} {sentence(4, 50)}",
        f"{sentence(5, 12)}\t{passage}\n\n{sentence(6, 3)}",
        passage,
        "echo " * 90,
        ("one two three four five six seven\n") * 12,
        "echo " * 36 + sentence(7, 40),
        "",
        " \n\t ",
        None,
        "short",
        "Short.",
        sentence(8, 34),
        sentence(9, 6000),
        sentence(9, 3000),
    ]
    return [*enumerate(texts)] + [(100 + i, sentence(50 + i, 5 + i)) for i in range(40)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as documents, with extra columns named like some that operators add."""
    table = [(i, t, None if i == 3 else "en", f"src{i % 3}", 1, "x") for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, spans int, kept string"
    return spark.createDataFrame(table, schema).repartition(5)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
