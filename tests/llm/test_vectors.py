"""Near copies and hard negatives among embeddings, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchspark.llm import embedding_links, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, kept string"


@pytest.fixture(scope="module")
def vectors():
    """(vec_id, embedding, label): three groups of near copies, exact copies, noise and odd rows."""
    r = np.random.default_rng(3)
    centres = r.standard_normal((3, 24))
    rows = []
    for i in range(330):
        near = centres[i % 3] + r.standard_normal(24) * 0.1
        rows.append((near if i < 240 else r.standard_normal(24)) * (1 + i % 4))
    rows += [rows[0], rows[0], rows[250]]
    table = [(i, v.astype(np.float32).tolist(), int(i % 5 == 0)) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3, table[0][1]]
    return table + [(1000 + i, v, None if i == 6 else 1) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("part_rows", [1024, 40])
def test_links_are_those_of_all_pairs(spark, vectors, part_rows, monkeypatch):
    monkeypatch.setattr(embedding_links, "PART_ROWS", part_rows)
    good = [(i, np.array(v, float), label) for i, v, label in vectors if i < 1000]
    links = {i: set() for i, *_ in vectors}
    for a, v, x in good:
        for b, w, y in good:
            if a != b and x == y and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[a].add(b)
    group = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (at := todo.pop()) not in group:
                group[at] = i
                todo += links[at]
    found = embedding_links.near_duplicate_vectors(frame(spark, vectors)).collect()
    assert len(found) == len(vectors) and max(map(len, links.values())) > 50
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (len(links[r.vec_id]), group[r.vec_id], group[r.vec_id] == r.vec_id), r


def test_no_vectors(spark, vectors):
    none = frame(spark, vectors).where("false")
    assert embedding_links.near_duplicate_vectors(none).collect() == []
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).collect() == []


@pytest.mark.parametrize("block", [4096, 20])
def test_negatives_are_those_of_all_pairs(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", block * 3)
    monkeypatch.setattr(hard_negatives, "STRIDE", 16)
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in vectors if i < 1000 or i == 1002]
    want = set()
    for a, v, x in rows:
        if a % 7:
            continue
        scored = sorted((-int(v @ w), b, y) for b, w, y in rows if b != a)
        for s, p, _ in [c for c in scored if c[2] == x][:5]:
            fits = [(b, -t) for t, b, y in scored if y != x and -80 * s <= -100 * t <= -100 * s]
            want |= {(a, p, rank, b, -s, t) for rank, (b, t) in enumerate(fits[:5], 1)}
    found = hard_negatives.mine_hard_negatives(frame(spark, vectors), F.col("vec_id") % 7 == 0).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100


def test_a_list_is_left_once_nothing_better_can_follow():
    r = np.random.default_rng(1)
    near = np.round(r.standard_normal((40, 16)) * 5 + 200).astype(int)
    far = np.round(r.standard_normal((2000, 16)) * 5 - 200).astype(int)
    rows = np.concatenate([near, far])
    bounds = hard_negatives._bounds(near[:5].astype(float), rows.astype(float))
    lengths = np.linalg.norm(near[:5], axis=1)
    assert (near[:5] @ rows.T <= lengths[:, None] * bounds).all()
    assert (bounds[40:] < bounds[:40].min()).all()
