"""Player registry: recent players, name search, selector labels and pitch fetch.

A search splits the typed text on white space: the last token is the
surname and, with two or more tokens, the first is the given name.  Names are
compared trimmed and lower-cased, without folding accents.  Searching a whole
log of typed names is an equi-join on the lower-cased surname, so it scales
with the log and the registry rather than with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.text import player_label, search_terms

# Earliest last season for a searchable player (start of pitch tracking).
RECENT_SINCE = 2015

SEARCH_COLUMNS = ("name_first", "name_last", "key_mlbam", "mlb_played_last")


def recent_players(players: DataFrame, since: int = RECENT_SINCE) -> DataFrame:
    """Registry rows last active in ``since`` or later, with the four searched columns."""
    if "mlb_played_last" not in players.columns:
        return players.select(*[c for c in SEARCH_COLUMNS if c in players.columns])
    last = F.nanvl(F.col("mlb_played_last").cast("double"), F.lit(None).cast("double"))
    return players.where(last >= since).select(*SEARCH_COLUMNS)


def _name_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def player_search(players: DataFrame, query: str) -> DataFrame:
    """Recent players whose surname (and given name, when typed) match ``query``."""
    surname, given = search_terms(F.lit(query))
    found = recent_players(players).where(
        surname.isNotNull()
        & (_name_key(F.col("name_last")) == surname)
        & (given.isNull() | (_name_key(F.col("name_first")) == given))
    )
    return found


def options_of(found: DataFrame) -> DataFrame:
    """Distinct ``First Last (ID: n)`` labels with their ids."""
    return found.select(
        player_label(F.col("name_first"), F.col("name_last"), F.col("key_mlbam")).alias("label"),
        "key_mlbam",
    ).distinct()


def player_options(players: DataFrame, query: str) -> DataFrame:
    """Selectable labels for the players a search finds; namesakes differ by id."""
    return options_of(player_search(players, query))


def player_lookup(lookups: DataFrame, players: DataFrame) -> DataFrame:
    """Every logged search resolved to its candidate players.

    The log is joined to recent players on the lower-cased surname; the given
    name, when typed, is a residual condition.  Repeated texts resolve alike.
    """
    surname, given = search_terms(F.col("query_text"))
    asked = lookups.select("lookup_id", surname.alias("_surname"), given.alias("_given")).where(
        F.col("_surname").isNotNull()
    )
    people = recent_players(players).select(
        _name_key(F.col("name_last")).alias("_surname"),
        _name_key(F.col("name_first")).alias("_first"),
        player_label(F.col("name_first"), F.col("name_last"), F.col("key_mlbam")).alias("label"),
        "key_mlbam",
    )
    matched = asked.join(people, "_surname").where(
        F.col("_given").isNull() | (F.col("_first") == F.col("_given"))
    )
    return matched.select("lookup_id", "label", "key_mlbam").distinct()


def partial_name_lookup(lookups: DataFrame, players: DataFrame) -> DataFrame:
    """Every logged search resolved to the recent players whose names begin as typed.

    Surnames are filed under each of their beginnings, so the log finds them
    with an equi-join.  ``full_match`` tells whether the whole names match too.
    """
    surname, given = search_terms(F.col("query_text"))
    asked = lookups.select("lookup_id", surname.alias("_begins"), given.alias("_given")).where(
        F.col("_begins").isNotNull()
    )
    last = F.nanvl(F.col("mlb_played_last").cast("double"), F.lit(None).cast("double"))
    people = (
        players.where(last >= RECENT_SINCE)
        .withColumns({"_last": _name_key(F.col("name_last")), "_first": _name_key(F.col("name_first"))})
        .where("_last != ''")
    )
    beginnings = F.transform(
        F.sequence(F.lit(1), F.char_length("_last")), lambda n: F.substring(F.col("_last"), F.lit(1), n)
    )
    found = asked.join(people.withColumn("_begins", F.explode(beginnings)), "_begins").where(
        F.col("_given").isNull() | F.startswith("_first", "_given")
    )
    whole = (F.col("_last") == F.col("_begins")) & (
        F.col("_given").isNull() | (F.col("_first") == F.col("_given"))
    )
    return found.select(
        "lookup_id", "key_person", "key_mlbam", "name_first", "name_last", whole.alias("full_match")
    )


def typing_errors(a: Column, b: Column) -> Column:
    """0 for equal texts, 1 for one typing error between them, null for more.

    An error is one character added, left out or replaced, or two neighbours swapped.
    """
    steps = F.levenshtein(a, b, 2)

    def swapped_at(i: Column) -> Column:
        start, one = F.substring(a, F.lit(1), i - 1), F.lit(1)
        return b == F.concat(start, F.substring(a, i + 1, one), F.substring(a, i, one), F.substring(a, i + 2, F.char_length(a)))

    swapped = (steps == 2) & (F.char_length(a) == F.char_length(b))
    return (
        F.when(steps.between(0, 1), steps)
        .when(swapped & F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), swapped_at), F.lit(1))
        .cast("int")
    )


def _letter_left_out(name: Column) -> Column:
    """The name itself and each form of it with one character left out."""
    n = F.char_length(name)
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n)),
    )
    return F.array_distinct(F.array_append(without, name))


def close_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(typed, known, errors) of all texts that are at most one typing error apart.

    Both tables have one text column.  Names that close share a form with one character
    left out, so an equi-join on these forms finds them.  Typed texts too long or too
    short for any known name are dropped first, before their forms are made.
    """
    typed, known = typed.toDF("typed").distinct(), known.toDF("known").distinct()
    length = F.char_length("known")
    lengths = known.select(F.explode(F.array(length - 1, length, length + 1)).alias("n")).distinct()
    typed = typed.join(lengths, F.char_length("typed") == F.col("n"), "left_semi")
    forms = typed.withColumn("form", F.explode(_letter_left_out(F.col("typed"))))
    return (
        forms.join(known.withColumn("form", F.explode(_letter_left_out(F.col("known")))), "form")
        .select("typed", "known")
        .distinct()
        .withColumn("errors", typing_errors(F.col("typed"), F.col("known")))
        .where("errors is not null")
    )


def misspelt_name_lookup(lookups: DataFrame, players: DataFrame) -> DataFrame:
    """Every logged search resolved to recent players, allowing for one typing error.

    ``errors`` is 0 or 1, over surname and given name together.  A search without a
    given name compares surnames only.
    """
    surname, given = search_terms(F.col("query_text"))
    asked = lookups.select("lookup_id", surname.alias("typed"), given.alias("_given")).where("typed is not null")
    last = F.nanvl(F.col("mlb_played_last").cast("double"), F.lit(None).cast("double"))
    people = players.where(last >= RECENT_SINCE).select(
        "key_person", "key_mlbam", "name_first", "name_last", _name_key(F.col("name_last")).alias("known")
    )
    close = close_names(asked.select("typed"), people.select("known"))
    in_given = F.when(F.col("_given").isNull(), 0).otherwise(typing_errors(F.col("_given"), _name_key(F.col("name_first"))))
    return (
        asked.join(close, "typed")
        .join(people, "known")
        .withColumn("errors", F.col("errors") + in_given)
        .where("errors <= 1")
        .select("lookup_id", "key_person", "key_mlbam", "name_first", "name_last", "errors")
    )


def pitches_for_players(clean: DataFrame, found: DataFrame) -> DataFrame:
    """Clean pitches of every player a search found, each pitch once.

    A semi-join: namesakes or repeated registry rows with the same id cannot
    duplicate pitches.  The search result is small, so Spark's size-checked
    broadcast (at plan time or adaptively at run time) avoids shuffling pitches.
    """
    ids = found.where(F.col("key_mlbam").isNotNull()).select(
        F.col("key_mlbam").alias("pitcher")
    )
    return clean.join(ids, "pitcher", "left_semi").select(*clean.columns)


RECENT_PLAYERS_SQL = """
SELECT name_first, name_last, key_mlbam, mlb_played_last FROM players WHERE mlb_played_last >= 2015
"""


# Python's white space as an RE2 class, for the reference SQL's tokeniser.
_SQL_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def _terms_sql(source: str) -> str:
    """(row_id, surname, given) of each searchable text in ``source(row_id, query_text)``."""
    return f"""
SELECT row_id, lower(t[-1]) AS surname, CASE WHEN len(t) > 1 THEN lower(t[1]) END AS given
FROM (SELECT row_id, query_text,
             list_filter(regexp_split_to_array(query_text, '{_SQL_SPACE}'), lambda x: x <> '') AS t
      FROM {source})
WHERE length(query_text) >= 3 AND len(t) > 0
"""


_RECENT = (
    "SELECT name_first, name_last, key_mlbam, mlb_played_last FROM players"
    " WHERE mlb_played_last >= 2015"
)

_MATCHES = f"""
SELECT q.row_id, r.name_first, r.name_last, r.key_mlbam, r.mlb_played_last
FROM ({_terms_sql('asked')}) q JOIN ({_RECENT}) r
  ON lower(trim(r.name_last, ' ')) = q.surname
 AND (q.given IS NULL OR lower(trim(r.name_first, ' ')) = q.given)
"""

_LABEL = (
    "coalesce(name_first, '') || ' ' || coalesce(name_last, '') || ' (ID: '"
    " || coalesce(CAST(key_mlbam AS VARCHAR), '') || ')'"
)

PLAYER_LOOKUP_SQL = f"""
WITH asked AS (SELECT lookup_id AS row_id, query_text FROM name_lookups)
SELECT DISTINCT row_id AS lookup_id, {_LABEL} AS label, key_mlbam FROM ({_MATCHES})
"""

# The most often typed search text (ties: smallest text) stands for "the search".
_MOST_ASKED = """
asked AS (SELECT 0 AS row_id, query_text FROM name_lookups
          GROUP BY query_text ORDER BY count(*) DESC, query_text LIMIT 1)
"""

PLAYER_SEARCH_SQL = (
    f"WITH {_MOST_ASKED} SELECT name_first, name_last, key_mlbam, mlb_played_last FROM ({_MATCHES})"
)

PLAYER_OPTIONS_SQL = f"WITH {_MOST_ASKED} SELECT DISTINCT {_LABEL} AS label, key_mlbam FROM ({_MATCHES})"


def _pitches_for_players_sql() -> str:
    from pitchspark.functions.sql_text import CLEAN_PITCHES

    return (
        f"WITH pitch_ingest AS ({CLEAN_PITCHES}), {_MOST_ASKED}"
        f" SELECT * FROM pitch_ingest WHERE pitcher IN (SELECT key_mlbam FROM ({_MATCHES}))"
    )


PITCHES_FOR_PLAYERS_SQL = _pitches_for_players_sql()
