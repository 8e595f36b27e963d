"""String helpers: name tokens for the search box and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as white space, as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Shortest search text the search box acts on.
MIN_SEARCH_LENGTH = 3


def name_tokens(text: Column) -> Column:
    """White-space separated tokens of ``text``, empty tokens removed."""
    parts = F.split(text, WHITESPACE_CLASS + "+")
    return F.filter(parts, lambda t: t != "")


def search_terms(text: Column) -> tuple[Column, Column]:
    """(surname, given name) of a typed search, lower-cased, null when not searchable.

    The last token is the surname; with two or more tokens the first is the
    given name and middle tokens are ignored.  Text under three characters
    or made only of white space searches nothing.
    """
    tokens = name_tokens(text)
    n = F.size(tokens)
    searchable = (F.length(text) >= MIN_SEARCH_LENGTH) & (n > 0)
    surname = F.when(searchable, F.lower(F.element_at(tokens, -1)))
    given = F.when(searchable & (n > 1), F.lower(F.element_at(tokens, 1)))
    return surname, given


def player_label(name_first: Column, name_last: Column, key_mlbam: Column) -> Column:
    """``First Last (ID: n)``; a null name prints as empty text."""
    return F.concat(
        F.coalesce(name_first, F.lit("")),
        F.lit(" "),
        F.coalesce(name_last, F.lit("")),
        F.lit(" (ID: "),
        F.coalesce(key_mlbam.cast("string"), F.lit("")),
        F.lit(")"),
    )


def pitch_option_label(pitch_type: Column, name: Column) -> Column:
    """``CODE — Name`` as offered in the pitch-type selector (U+2014 em dash)."""
    return F.concat(pitch_type, F.lit(" — "), name)


def one_decimal(x: Column) -> Column:
    """A number written with one decimal, like ``94.1``."""
    return F.format_string("%.1f", x)
