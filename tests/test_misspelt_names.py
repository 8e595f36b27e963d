"""Name searches with a typing error, against a comparison of every search with every player.

The names are made up for these tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchspark.operators import players
from pitchspark.plans import loading


def errors(a: str, b: str) -> int:
    """0 if equal, 1 if one edit leads from ``a`` to ``b``, else 2."""
    if a == b:
        return 0
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    ends = [(a[i + 1 :], b[i + 1 :]), (a[i:], b[i + 1 :]), (a[i + 1 :], b[i:])]
    swapped = a[i : i + 2][::-1] == b[i : i + 2] and len(a[i : i + 2]) == 2 and a[i + 2 :] == b[i + 2 :]
    return 1 if swapped or any(x == y for x, y in ends) else 2


def test_errors_of_random_words(spark):
    r = random.Random(4)
    words = ["", "a", "é", *("".join(r.choices("abé\U0001f642", k=r.randrange(1, 6))) for _ in range(60))]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for row in pairs.withColumn("n", players.typing_errors(F.col("a"), F.col("b"))).collect():
        assert row.n == (errors(row.a, row.b) if errors(row.a, row.b) < 2 else None), row
    close = players.close_names(pairs.select("a"), pairs.select("b")).collect()
    want = {(a, b, errors(a, b)) for a in words for b in words if errors(a, b) < 2}
    assert {tuple(r) for r in close} == want and len(close) == len(want)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_every_player_within_one_error_is_found(spark, folder, request):
    tables = request.getfixturevalue(folder)
    people, asked = loading.players(spark, tables), loading.name_lookups(spark, tables)
    names = [(p.name_first, p.name_last) for p in people.collect()]
    slips = [(10**6 + i, f"{(f or 'x')[1:]} {last.strip().split(' ')[-1]}") for i, (f, last) in enumerate(names)]
    slips += [(2 * 10**6 + i, last.strip()[1:2] + last.strip()[:1] + last.strip()[2:]) for i, (_, last) in enumerate(names)]
    slips += [(3 * 10**6, "x" * 100_000), (3 * 10**6 + 1, "  a"), (3 * 10**6 + 2, " \t  ")]
    asked = asked.select("lookup_id", "query_text").union(spark.createDataFrame(slips, "lookup_id long, query_text string"))
    want = set()
    recent = people.where("mlb_played_last >= 2015").collect()
    for lookup_id, text in asked.distinct().collect():
        tokens = text.lower().split()
        if len(text) < 3 or not tokens:
            continue
        for p in recent:
            n = errors(tokens[-1], p.name_last.strip(" ").lower())
            if n < 2 and len(tokens) > 1:
                n += errors(tokens[0], p.name_first.strip(" ").lower()) if p.name_first is not None else 2
            if n < 2:
                want.add((lookup_id, p.key_person, n))
    found = players.misspelt_name_lookup(asked, people).select("lookup_id", "key_person", "errors").collect()
    assert {tuple(r) for r in found} == want
    assert any(n for *_, n in want)
