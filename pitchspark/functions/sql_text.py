"""Snippets of DuckDB SQL used to write the reference SQL of each query.

The reference SQL states what a query returns in plain SQL, independently of
the DataFrame code, so that tests can compare the two.  These helpers spell
the shared rules (rounding, percentages, exact means, cleaning) once.
"""

from __future__ import annotations

from pitchspark.functions.outcomes import (
    CALLED_STRIKE,
    IN_PLAY_OUTCOMES,
    PITCH_TYPE_NAMES,
    SWING_OUTCOMES,
    WHIFF_OUTCOMES,
)


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def round1(x: str) -> str:
    return f"(round_even(CAST(({x}) AS DOUBLE) * 10, 0) / 10)"


def round1_nearest(x: str) -> str:
    return f"CAST(printf('%.1f', CAST(({x}) AS DOUBLE)) AS DOUBLE)"


def ratio(a: str, b: str) -> str:
    return f"(CAST(({a}) AS DOUBLE) / NULLIF(({b}), 0) * 100)"


def pct(a: str, b: str) -> str:
    return round1(ratio(a, b))


def mean(x: str) -> str:
    return f"(CAST(sum(CAST(({x}) AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count({x}), 0))"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


PITCH_NAME_CASE = (
    "coalesce(CASE pitch_type "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PITCH_TYPE_NAMES.items())
    + " END, pitch_type)"
)

IN_WINDOW = "(month({d}) * 100 + day({d}) BETWEEN 320 AND 1005)"



def clean_rows(source: str = "raw_pitches", carry: str = "") -> str:
    """The clean pitches of ``source`` as a SELECT; ``carry`` lists columns to put in front."""
    return f"""
SELECT {carry + ", " if carry else ""}CAST(game_date AS DATE) AS game_date, pitcher, player_name, pitch_type, pitch_name,
       {nan_null('release_speed')} AS release_speed,
       {nan_null('release_spin_rate')} AS release_spin_rate,
       {nan_null('plate_x')} AS plate_x,
       {nan_null('plate_z')} AS plate_z,
       description, balls, strikes, stand, events, zone, type,
       coalesce(description IN ({quoted(WHIFF_OUTCOMES)}), false) AS is_whiff,
       coalesce(description IN ({quoted(SWING_OUTCOMES)}), false) AS is_swing,
       coalesce(description = '{CALLED_STRIKE}', false) AS is_called_strike,
       {PITCH_NAME_CASE} AS pitch_name_clean,
       CAST(year(CAST(game_date AS DATE)) AS INTEGER) AS season
FROM {source}
WHERE {IN_WINDOW.format(d='CAST(game_date AS DATE)')}
  AND pitch_type IS NOT NULL AND pitch_type <> ''
  AND stand IN ('L', 'R')
"""


CLEAN_PITCHES = clean_rows()


def with_clean(body: str) -> str:
    """Prefix a query over ``pitch_ingest`` with the clean-table CTE."""
    return f"WITH pitch_ingest AS ({CLEAN_PITCHES})\n{body}"


def with_clean_and(ctes: str, body: str) -> str:
    """Like ``with_clean`` with further CTEs (``name AS (...), ...``)."""
    return f"WITH pitch_ingest AS ({CLEAN_PITCHES}),\n{ctes}\n{body}"


IN_PLAY_LIST = quoted(IN_PLAY_OUTCOMES)
WHIFF_LIST = quoted(WHIFF_OUTCOMES)
STRIKE_LIST = quoted(WHIFF_OUTCOMES + (CALLED_STRIKE,))
