"""Text helpers. Lengths and substrings count Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by trimming: the Unicode White_Space property (which
# includes U+2028 and U+2029) plus the byte-order mark U+FEFF.
TRIM_CLASS = r"[\p{IsWhite_Space}\x{FEFF}]"

# A word is three or more ASCII letters; Java's '$' also matches before one
# final line terminator, so a token like 'dog\n' counts as a word.
WORD_PATTERN = r"^[a-z]{3,}$"

# Writing scripts reported by the script breakdown.
SCRIPTS = ("Latin", "Telugu", "Devanagari", "Han")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c) -> Column:
    return F.length(_col(c))


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space (NULL stays NULL)."""
    return F.regexp_replace(_col(c), rf"^{TRIM_CLASS}+|{TRIM_CLASS}+$", "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(_col(c).rlike(rf"^{TRIM_CLASS}*$"), F.lit(True))


def preview(c, n: int = 50, always_ellipsis: bool = False) -> Column:
    """First ``n`` code points, with '...' when cut (or always, as the older client did)."""
    t = _col(c)
    if always_ellipsis:
        return F.concat(F.substring(t, 1, n), F.lit("..."))
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def tokens(text) -> Column:
    """Lower-cased tokens split on U+0020 only, as an array (punctuation stays)."""
    return F.split(F.lower(_col(text)), " ")


def is_word(token) -> Column:
    return _col(token).rlike(WORD_PATTERN)


def first_letter_script(text) -> Column:
    """Script of the first letter: Latin, Telugu, Devanagari, Han, Other, or None without letters."""
    letter = F.regexp_extract(_col(text), r"(\p{L})", 1)
    expr = F.when(letter == "", F.lit("None"))
    for script in SCRIPTS:
        expr = expr.when(letter.rlike(rf"^\p{{Is{script}}}$"), F.lit(script))
    return expr.otherwise(F.lit("Other"))
