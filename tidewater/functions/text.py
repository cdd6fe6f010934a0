"""Column expressions for the three tokenizations used by the text operators.

The tokenizations give different answers on the same line and must stay apart:

* stripped tokens: delete the 32 ASCII punctuation characters, then split on
  Unicode whitespace; case is kept, so ``don't`` becomes ``dont``;
* word tokens: lower-case, then take maximal runs of Unicode letters, Unicode
  numbers and underscores, so ``don't`` gives ``don`` and ``t``;
* ASCII-cleaned pieces: delete everything but ASCII letters, digits and the
  space, then split at spaces (used for stop-word removal and bigrams).

Every expression is a built-in Spark function, so the work stays in the JVM
inside whole-stage code generation.  The regular expressions use only syntax
that Java and RE2 read the same way, so the same patterns serve the DuckDB
statements that check the results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as a
# regex class of the four ASCII ranges they occupy.
ASCII_PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"

# Unicode whitespace as Python's str.split() sees it: tab to carriage return,
# the information separators U+001C-U+001F, space, next line (U+0085), no-break
# space, ogham space mark, U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
STRIPPED_TOKEN_PATTERN = "[^" + WHITESPACE_CHARS + "]+"

# A word token: a maximal run of Unicode letters, Unicode numbers and underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Characters that survive the ASCII clean-up, upper case allowed or not.
NOT_ASCII_ALNUM_SPACE = r"[^A-Za-z0-9 ]"
NOT_LOWER_ALNUM_SPACE = r"[^a-z0-9 ]"

# Initials that disqualify a five-letter word.
ASCII_VOWELS = ("A", "E", "I", "O", "U", "a", "e", "i", "o", "u")


def strip_punctuation(line: Column) -> Column:
    """``line`` with the 32 ASCII punctuation characters deleted."""
    return F.regexp_replace(line, ASCII_PUNCTUATION_CLASS, "")


def stripped_tokens(line: Column) -> Column:
    """Array of the stripped tokens of ``line`` (empty for a blank line)."""
    return F.regexp_extract_all(
        strip_punctuation(line), F.lit(STRIPPED_TOKEN_PATTERN), F.lit(0)
    )


def word_tokens(line: Column) -> Column:
    """Array of the lower-cased Unicode word tokens of ``line``."""
    return F.regexp_extract_all(F.lower(line), F.lit(WORD_TOKEN_PATTERN), F.lit(0))


def ascii_clean(line: Column) -> Column:
    """``line`` keeping only ASCII letters, digits and spaces."""
    return F.regexp_replace(line, NOT_ASCII_ALNUM_SPACE, "")


def ascii_words(line: Column) -> Column:
    """Pieces of the ASCII-cleaned line split on runs of spaces, empty pieces dropped."""
    return F.filter(F.split(ascii_clean(line), " +"), lambda w: w != "")


def bigram_pieces(line: Column, keep_empty: bool = True) -> Column:
    """Lower-cased, ASCII-cleaned pieces of ``line`` split at every single space.

    Repeated, leading or trailing spaces give empty pieces unless
    ``keep_empty`` is false, in which case they are removed before pairing.
    """
    cleaned = F.regexp_replace(F.lower(line), NOT_LOWER_ALNUM_SPACE, "")
    pieces = F.split(cleaned, " ", -1)
    if not keep_empty:
        pieces = F.filter(pieces, lambda w: w != "")
    return pieces


def neighbour_pairs(pieces: Column, sep: str = "|") -> Column:
    """Array of ``a|b`` strings, one for each piece and the piece after it."""
    n = F.size(pieces)
    last = F.greatest(n - 1, F.lit(0))
    return F.zip_with(
        F.slice(pieces, 1, last),
        F.slice(pieces, 2, last),
        lambda a, b: F.concat(a, F.lit(sep), b),
    )
