"""Tokenizers, the blank-message test and record renderers.

Two tokenizers are used by the word-count jobs and they differ on purpose:

* ``word_tokens`` lower-cases the line (full Unicode case mapping) and splits
  it at every run of characters other than ASCII letters, digits and
  underscore, dropping empty pieces.  ``Café`` gives ``caf``, ``a_b`` stays
  whole and ``it's`` gives ``it`` and ``s``.
* ``whitespace_tokens`` keeps case and punctuation and splits at every single
  white-space character after trailing white space is removed, so doubled or
  leading white space yields empty tokens.  An empty line is one empty token,
  a line of only white space has none.

Both are JVM-side ``split`` / ``filter`` expressions, so tokenizing stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.util import col_of

# Separators of word_tokens: anything but ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"
# A word: a maximal run of ASCII letters, digits and underscore.
WORD = r"[A-Za-z0-9_]+"

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# White space for blank-message detection: the ASCII set above, the
# information separators U+001C to U+001F, and the Unicode space separators
# except the no-break spaces U+00A0, U+2007 and U+202F.
BLANK_CHARS = r" \t\n\x0B\f\r\x1C-\x1F\u1680\u2000-\u2006\u2008-\u200A\u205F\u3000"


def word_tokens(line) -> Column:
    """Array of the line's words (see module doc).

    Splitting at separator runs and dropping empty pieces is the same as
    taking every maximal run of word characters, which one compiled pattern
    finds without building empty pieces.
    """
    return F.regexp_extract_all(F.lower(col_of(line)), F.lit(WORD), 0)


def whitespace_tokens(line) -> Column:
    """Array of whitespace-separated tokens, case and punctuation kept."""
    c = col_of(line)
    stripped = F.regexp_replace(c, ASCII_WHITESPACE + r"+\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ASCII_WHITESPACE, -1)))


def is_blank(text) -> Column:
    """True for null, empty or white-space-only text (never null itself)."""
    c = col_of(text)
    return c.isNull() | ~c.rlike("[^" + BLANK_CHARS + "]")


def render_tuple(*cols) -> Column:
    """``(a,b,c)``: the tuple form of a record; nulls are written ``null``."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def render_csv(*cols) -> Column:
    """``a,b,c`` with nulls written ``null``."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat_ws(",", *parts)


def render_words(*parts, sep: str = " ") -> Column:
    """Join literal or column parts with ``sep``; null columns become ``null``.

    ``render_words(F.lit("WC"), "word", "frequency")`` gives ``WC word 3``;
    ``render_words("word", F.lit(":"), "count")`` gives ``word : 3``.
    """
    cols = [F.coalesce(col_of(p).cast("string"), F.lit("null")) for p in parts]
    return F.concat_ws(sep, *cols)


def prefix_values(text, prefix: str = "PREFIX:") -> Column:
    """``prefix`` + the whole text (a null text stays null)."""
    return F.concat(F.lit(prefix), col_of(text))


def suffix_values(text, suffix: str = "!!!", null_as: str | None = "null") -> Column:
    """The text + ``suffix``; a null text is written as ``null_as`` first."""
    c = col_of(text)
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return F.concat(c, F.lit(suffix))
