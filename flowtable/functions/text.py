"""Tokenizers and text helpers as Column expressions.

Three tokenizations are in use:

* ``ascii_tokens`` -- maximal runs of characters that are not ASCII whitespace
  (space, tab, LF, VT, FF, CR).  Everything else, including U+00A0, punctuation and
  digits, belongs to a token.  Case is kept.
* ``space_pieces`` -- split at every single U+0020 space, dropping empty pieces,
  optionally after lower-casing (the message-stream word count).
* ``fields`` -- the same rule as ``ascii_tokens`` used to cut delimited records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of the six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda t: t != F.lit(""))


def ascii_tokens(line: Column) -> Column:
    """Array of the maximal non-ASCII-whitespace runs of ``line`` (empty for blank lines)."""
    return _non_empty(F.split(line, ASCII_WHITESPACE))


def space_pieces(line: Column, lowercase: bool = True) -> Column:
    """Pieces of ``line`` between single U+0020 spaces, empty pieces dropped."""
    text = F.lower(line) if lowercase else line
    return _non_empty(F.split(text, " "))


def fields(line: Column) -> Column:
    """Fields of a whitespace-separated record line."""
    return ascii_tokens(line)


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as a line reader splitting at LF leaves it."""
    return F.regexp_replace(line, "\\r\\z", "")


def strip_space(text: Column) -> Column:
    """``text`` without the Unicode white space at both ends."""
    return F.regexp_replace(text, "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+\\z", "")


def fold_case(text: Column) -> Column:
    """Unicode simple case folding: each character's upper case in lower case where that is one
    character, else its own lower case.  The dotless i and the dotted capital I have no single
    other case and stay as they are."""
    def fold(c: Column) -> Column:
        upper = F.upper(c)
        # The substring keeps the optimizer from reading lower(upper(c)) as lower(c).
        return F.when(c.isin("\u0130", "\u0131"), c).when(F.length(upper) == 1, F.lower(F.substring(upper, 1, 1))).otherwise(F.lower(c))

    folded = F.transform(F.split(text, ""), fold)
    return F.when(text.rlike("^[\\x00-\\x7F]*\\z"), F.lower(text)).otherwise(F.array_join(folded, ""))
