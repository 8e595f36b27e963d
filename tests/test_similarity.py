"""Pitch-mix neighbours equal an all-pairs comparison, including mixes sharing no code."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame
from support import duck

from pitchspark.operators import cleaning, similarity
from pitchspark.plans import batch


def close(got, want):
    g = {(r[0], r[1], r[2]): (r[3], r[4]) for r in got}
    w = {(r[0], r[1], r[2]): (r[3], r[4]) for r in want}
    assert set(g) == set(w)
    for k, (other, sim) in w.items():
        assert abs(g[k][1] - sim) < 1e-9, k
        assert g[k][0] == other or abs(g[k][1] - sim) < 1e-12, k


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_matches_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    got = batch.similar_pitchers(spark, folder).collect()
    close(got, duck(folder).execute(similarity.SIMILAR_PITCHERS_SQL).fetchall())


def test_mixes_without_shared_codes_fill_with_smallest_ids(spark):
    rows = []
    for p, code in [(1, "KN"), (2, "FF"), (3, "FF"), (4, "SL"), (5, "EP"), (6, "CH"), (7, "FF")]:
        rows += [pitch(pitcher=p, pitch_type=code)] * 50
    clean = cleaning.clean_pitches(raw_frame(spark, rows))
    got = {(r["pitcher"], r["rank"]): (r["other_pitcher"], r["similarity"])
           for r in similarity.similar_pitchers(clean).collect()}
    assert [got[(1, k)] for k in range(1, 6)] == [(2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0), (6, 0.0)]
    assert [got[(2, k)][0] for k in range(1, 6)] == [3, 7, 1, 4, 5]


def test_equal_mixes_rank_by_id_across_blocks(spark):
    """Equal shares are equally alike whatever the number of pitches and however blocks fall."""
    rows = []
    for p in range(1, 31):
        rows += ([pitch(pitcher=p, pitch_type="FF")] * 2 + [pitch(pitcher=p, pitch_type="SL")]) * (20 + p % 3)
    clean = cleaning.clean_pitches(raw_frame(spark, rows))
    got = {(r["pitcher"], r["rank"]): (r["other_pitcher"], r["similarity"])
           for r in similarity.similar_pitchers(clean, block_pitchers=4).collect()}
    want = {(p, k + 1): (o, 1.0) for p in range(1, 31) for k, o in enumerate([o for o in range(1, 8) if o != p][:5])}
    assert got == want
