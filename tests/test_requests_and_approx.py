"""Report-request location samples, and the approximate reports, against brute force."""

from __future__ import annotations

from collections import Counter

import pytest
from support import duck

from pitchspark.functions.sql_text import with_clean
from pitchspark.plans import batch


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_request_locations_laws(spark, mid_dir, con):
    """Each usable request gets min(location rows, cap) of its own location rows."""
    got = batch.request_locations(spark, mid_dir).collect()
    drawn = {}
    for r in got:
        drawn.setdefault(r["request_id"], Counter())[tuple(r)[1:]] += 1
    candidates = con.execute(with_clean("""
SELECT r.request_id, r.max_pitches, p.plate_x, p.plate_z, p.pitch_type, p.pitch_name_clean,
       p.description, p.stand
FROM report_requests r
JOIN (SELECT pitcher, season FROM pitch_ingest GROUP BY ALL HAVING count(*) >= 50) v USING (pitcher, season)
JOIN pitch_ingest p USING (pitcher, season)
WHERE (r.batter_hand = 'All' OR p.stand = CASE r.batter_hand WHEN 'Left (L)' THEN 'L' ELSE 'R' END)
  AND (r.pitch_types IS NULL OR len(r.pitch_types) = 0 OR list_contains(r.pitch_types, p.pitch_type))
  AND p.plate_x IS NOT NULL AND p.plate_z IS NOT NULL
  AND (r.result_filter NOT IN ('whiff', 'strike', 'hit')
       OR (r.result_filter = 'whiff' AND p.description IN ('swinging_strike', 'swinging_strike_blocked', 'foul_tip'))
       OR (r.result_filter = 'strike' AND p.description IN ('swinging_strike', 'swinging_strike_blocked', 'foul_tip', 'called_strike'))
       OR (r.result_filter = 'hit' AND p.description IN ('hit_into_play', 'hit_into_play_no_out', 'hit_into_play_score')))
""")).fetchall()
    pool, caps = {}, {}
    for row in candidates:
        pool.setdefault(row[0], Counter())[tuple(row[2:])] += 1
        caps[row[0]] = row[1]
    assert set(drawn) == set(pool)
    for rid, rows in pool.items():
        assert sum(drawn[rid].values()) == min(sum(rows.values()), caps[rid]), rid
        assert all(rows[k] >= n for k, n in drawn[rid].items()), rid


def test_request_locations_repeatable(spark, mid_dir):
    a = sorted(map(tuple, batch.request_locations(spark, mid_dir).collect()))
    b = sorted(map(tuple, batch.request_locations(spark, mid_dir).collect()))
    assert a == b


def test_approx_quantiles_within_rank_tolerance(spark, mid_dir, con):
    got = {
        (r["pitcher"], r["season"], r["pitch_type"]): r
        for r in batch.approx_velocity_quantiles(spark, mid_dir).collect()
    }
    speeds = {}
    for p, s, t, v in con.execute(with_clean(
        "SELECT pitcher, season, pitch_type, release_speed FROM pitch_ingest"
        " WHERE release_speed IS NOT NULL"
    )).fetchall():
        speeds.setdefault((p, s, t), []).append(v)
    assert set(got) == set(speeds)
    for k, values in speeds.items():
        values.sort()
        n = len(values)
        r = got[k]
        assert r["n"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1), (k, col)


def test_approx_distinct_batters_within_five_percent(spark, mid_dir, con):
    got = {(r[0], r[1]): r[2] for r in batch.approx_distinct_batters(spark, mid_dir).collect()}
    exact = dict(
        ((p, s), n)
        for p, s, n in con.execute(
            "SELECT pitcher, CAST(year(CAST(game_date AS DATE)) AS INTEGER), count(DISTINCT batter)"
            " FROM raw_pitches WHERE month(CAST(game_date AS DATE)) * 100 + day(CAST(game_date AS DATE))"
            " BETWEEN 320 AND 1005 AND pitch_type IS NOT NULL AND pitch_type <> ''"
            " AND stand IN ('L', 'R') GROUP BY ALL"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
