"""Pitch outcome classes and pitch-type names as Column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes where the batter swung and missed (a foul tip counts in any count).
WHIFF_OUTCOMES = ("swinging_strike", "swinging_strike_blocked", "foul_tip")

# Outcomes where the batter swung: the whiffs, fouls, bunt attempts and balls in play.
SWING_OUTCOMES = (
    "swinging_strike",
    "swinging_strike_blocked",
    "foul",
    "foul_tip",
    "hit_into_play",
    "hit_into_play_no_out",
    "hit_into_play_score",
    "foul_bunt",
    "missed_bunt",
)

CALLED_STRIKE = "called_strike"

# Outcomes that put the ball in play (the "hit" location filter).
IN_PLAY_OUTCOMES = ("hit_into_play", "hit_into_play_no_out", "hit_into_play_score")

# Outcome-filter names and the outcomes each keeps; any other name keeps all pitches.
OUTCOME_FILTERS = {
    "whiff": WHIFF_OUTCOMES,
    "strike": WHIFF_OUTCOMES + (CALLED_STRIKE,),
    "hit": IN_PLAY_OUTCOMES,
}

# Display names of the pitch-type codes; any other code is shown as itself.
PITCH_TYPE_NAMES = {
    "FF": "4-Seam Fastball",
    "SI": "Sinker",
    "FC": "Cutter",
    "SL": "Slider",
    "CH": "Changeup",
    "CU": "Curveball",
    "FS": "Splitter",
    "ST": "Sweeper",
    "KC": "Knuckle Curve",
    "KN": "Knuckleball",
    "EP": "Eephus",
    "CS": "Slow Curve",
    "FO": "Forkball",
    "SC": "Screwball",
}

# Event text that counts as a put-away (a strikeout double play does not).
STRIKEOUT = "strikeout"

# Two strikes: the count in which a pitch can put a batter away.
PUT_AWAY_STRIKES = 2


def _member(c: Column, values) -> Column:
    """Exact, case-sensitive membership that is false (never null) for null input."""
    return F.coalesce(c.isin(*values), F.lit(False))


def is_whiff(description: Column) -> Column:
    return _member(description, WHIFF_OUTCOMES)


def is_swing(description: Column) -> Column:
    return _member(description, SWING_OUTCOMES)


def is_called_strike(description: Column) -> Column:
    return description.eqNullSafe(F.lit(CALLED_STRIKE))


def pitch_name_clean(pitch_type: Column) -> Column:
    """Display name of a code; unknown codes (any case or spacing) name themselves."""
    names = F.create_map(*[F.lit(x) for x in chain.from_iterable(PITCH_TYPE_NAMES.items())])
    return F.coalesce(F.try_element_at(names, pitch_type), pitch_type)


def outcome_filter(description: Column, result_filter: str | None) -> Column:
    """Predicate of an outcome filter; names other than whiff/strike/hit keep every row."""
    values = OUTCOME_FILTERS.get(result_filter) if result_filter is not None else None
    if values is None:
        return F.lit(True)
    return _member(description, values)


def outcome_class(description: Column) -> Column:
    """The finest outcome class the filters distinguish: whiff, called, in_play or other."""
    return (
        F.when(description.isin(*WHIFF_OUTCOMES), F.lit("whiff"))
        .when(description == CALLED_STRIKE, F.lit("called"))
        .when(description.isin(*IN_PLAY_OUTCOMES), F.lit("in_play"))
        .otherwise(F.lit("other"))
    )


def classes_kept(result_filter: Column) -> Column:
    """For a column of outcome-filter names, the array of outcome classes each keeps."""
    every = F.array(*[F.lit(c) for c in ("whiff", "called", "in_play", "other")])
    return (
        F.when(result_filter == "whiff", F.array(F.lit("whiff")))
        .when(result_filter == "strike", F.array(F.lit("whiff"), F.lit("called")))
        .when(result_filter == "hit", F.array(F.lit("in_play")))
        .otherwise(every)
    )
