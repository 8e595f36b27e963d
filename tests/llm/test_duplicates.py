"""Repeated spans, SimHash groups and components against brute force."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from pitchspark.llm.components import connected_components
from pitchspark.llm.repeated_spans import remove_repeats
from pitchspark.llm.simhash import fingerprints, near_duplicates, near_links
from pitchspark.llm.stages import keep_one_of_each_group


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_windows_go_and_nothing_else(docs, rows, length):
    words = {i: (t or "").split() for i, t in rows}
    seen = Counter(tuple(w[k : k + length]) for w in words.values() for k in range(len(w) - length + 1))
    want = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if seen[tuple(w[k : k + length])] > 1:
                gone[k : k + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[i] = (len(w), sum(gone), kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, length).collect()}
    assert got == want


def test_colliding_words_and_spans_are_not_repeats(spark):
    # Thue-Morse sequences and their complements collide in every polynomial hash modulo 2**64.
    bits = [i.bit_count() & 1 for i in range(1 << 12)]
    before, after = (" ".join(f"{side}{i}" for i in range(40)) for side in ("left", "right"))
    words = [f"{before} {''.join('ab'[b ^ flip] for b in bits)} {after}" for flip in (0, 1)]
    spans = [" ".join(("yes", "no")[b ^ flip] for b in bits[: 1 << 11]) for flip in (0, 1)]
    texts = [*words, *spans]
    seen = Counter(tuple(w[i : i + 35]) for w in map(str.split, texts) for i in range(len(w) - 34))
    expected = []
    for w in map(str.split, texts):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append(len(gone))
    got = remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 35)
    assert [r.n_removed for r in got.orderBy("doc_id").collect()] == expected


def test_repeated_rows_are_copies(spark):
    text = " ".join(map(str, range(40)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(twice).collect()) == [0, 0, 40, 40]


def test_rows_without_an_id_share_passages(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [(None, words[:50]), (1, words[:50] + ["x"]), (2, ["y"] + words[5:]), (2, ["z"] * 3), (None, words[8:48])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts], "doc_id long, text string")
    got = Counter((r.doc_id, r.kept_text) for r in remove_repeats(docs, 35).collect())
    assert got == Counter([(None, ""), (1, "x"), (2, "y " + " ".join(words[50:])), (2, "z z z"), (None, "")])


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[j : j + k]), 42) for j in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    prints = {i: _fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along the links
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_lose_no_pair(spark, max_bits):
    import random

    r = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        v = r.getrandbits(64)
        values |= {v} | {v ^ sum(1 << b for b in r.sample(range(64), n)) for n in (1, 2, 3, 4) for _ in range(3)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    assert {(x.a, x.b) for x in links.collect()} == want


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(100, 101), (100, 101), (101, 102), (100, 102)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(roots) == 64
    assert len({roots[i] for i in range(31)}) == len({roots[i] for i in range(31, 61)}) == 1
    assert len(set(roots.values())) == 3


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    table = [(7, a), (7, a), (3, b), (None, b), (None, c), (None, d), (None, d), (5, a), (7, c + " more of it")]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    kept = Counter(tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect())
    assert kept == Counter([(5, a), (3, b), (None, c), (None, d), (7, c + " more of it")])


def test_empty_tables(empty):
    assert remove_repeats(empty).count() == fingerprints(empty).count() == near_duplicates(empty).count() == 0
