"""Exact rounding and the display formats of the service and its dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KIB = 1024
MIB = 1024 * 1024

# Sums of values up to this size fit exact decimals for any number of rows.
EXACT_UP_TO = 1e9

# Emoji that the dashboard shows for each emotion.
EMOTION_EMOJI = {"happy": "😊", "sad": "😢", "angry": "😠", "calm": "😌"}

# Text appended to the request text before synthesis, per emotion; the prefix
# is always empty.
EMOTION_SUFFIX = {"happy": "! 😊", "sad": "... 😢", "angry": "!! 😠", "calm": ". 😌"}

# Speaking-rate multipliers of the emotion table (documented with it; the
# service never applies them).
EMOTION_SPEED_MULTIPLIER = {"happy": 1.1, "sad": 0.8, "angry": 1.2, "calm": 0.7}

VALID_EMOTIONS = ("happy", "sad", "angry", "calm")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def half_even_quotient(numer, denom, digits: int) -> Column:
    """round_half_even(numer / denom, digits) * 10**digits as an exact integer.

    ``numer`` must be an integer or an exact decimal and ``denom`` a positive
    integer. Quotient and remainder come from exact decimal arithmetic, so no
    binary rounding or intermediate scale can tip a tie.
    """
    n = _col(numer).cast("decimal(27,10)")
    d = _col(denom).cast("decimal(20,0)")
    scaled = F.abs(n) * F.lit(10 ** digits).cast("decimal(5,0)")
    r = scaled % d
    q = ((scaled - r) / d).cast("decimal(38,0)")
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    mag = q + F.when(up, 1).otherwise(0)
    return F.when(n < 0, -mag).otherwise(mag)


def round_mean(total, count, digits: int = 2) -> Column:
    """Exact mean total/count rounded half-even to ``digits``, as a double (NULL if count is 0)."""
    q = half_even_quotient(total, count, digits)
    return F.when(_col(count) > 0, (q.cast("decimal(38,0)") / F.lit(10 ** digits)).cast("double"))


def exact_mean(c) -> Column:
    """Mean of a double column that does not depend on row order or partitioning.

    Values up to ``EXACT_UP_TO`` are summed as exact decimals and larger ones as
    doubles, and the two sums are added and divided once. Without larger values
    every run gives the same double.
    """
    x = _col(c)
    small = F.sum(F.when(F.abs(x) <= EXACT_UP_TO, x).cast("decimal(38,12)")).cast("double")
    return F.try_divide(F.coalesce(small, F.lit(0.0)) + F.coalesce(F.sum(large_part(x)), F.lit(0.0)), F.count(x))


def exact_decimal(c) -> Column:
    """A double as the exact decimal of its shortest text (1.15 stays 1.15, not 1.1499...).

    NULL for values beyond ``EXACT_UP_TO``, which :func:`large_part` holds.
    """
    x = _col(c)
    return F.when(F.abs(x) <= EXACT_UP_TO, x).cast("decimal(27,10)")


def large_part(c) -> Column:
    """The values that are too large for exact decimal sums, as doubles; NULL for the others."""
    x = _col(c)
    return F.when(F.abs(x) > EXACT_UP_TO, x)


def round_split_mean(exact, large, count, digits: int = 2) -> Column:
    """Rounded mean from a sum of exact decimals and a sum of large doubles (NULL if there are none)."""
    whole = F.coalesce(_col(exact).cast("double"), F.lit(0.0)) + _col(large)
    return F.when(_col(large).isNull(), round_mean(exact, count, digits)).otherwise(
        F.round(F.try_divide(whole, _col(count)), digits))


def exact_ratio_rounded(n, power: int, digits: int) -> Column:
    """round_half_even(n / power, digits) for an integer ``n`` and a divisor up to 10**7.

    The division runs on DECIMAL(20,0) / DECIMAL(7,0), which Spark evaluates
    with 8 fractional digits. For the divisors used here (1024, 1048576 and
    10**6) that is enough to tell a half exactly: a quotient within 5e-9 of a
    tie at ``digits`` places must equal the tie, so ``bround`` never sees a
    false tie and never misses a true one.
    """
    d = F.lit(power).cast("decimal(7,0)")
    return F.bround(_col(n).cast("decimal(20,0)") / d, digits)


def _two_decimals(x: Column) -> Column:
    """Text of a 2-decimal value in shortest form with at least one decimal (75.0, 1.1, 1.12)."""
    return F.regexp_replace(x.cast("decimal(22,2)").cast("string"), r"(\.\d)0$", "$1")


def size_label(n) -> Column:
    """Byte count as '<n> B' below 1 KiB, else KB below 1 MiB, else MB, 2 decimals half-even."""
    b = _col(n).cast("long")
    return (F.when(b < KIB, F.concat(b.cast("string"), F.lit(" B")))
            .when(b < MIB, F.concat(_two_decimals(exact_ratio_rounded(b, KIB, 2)), F.lit(" KB")))
            .when(b.isNotNull(), F.concat(_two_decimals(exact_ratio_rounded(b, MIB, 2)), F.lit(" MB"))))


def shortest_number(c) -> Column:
    """A double in shortest form, without a trailing '.0' (1.5 -> '1.5', 1.0 -> '1')."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def pitch_label(p) -> Column:
    p = _col(p)
    return F.when(p < 1.0, "Low").when(p > 1.0, "High").when(p.isNotNull(), "Normal")


def words_per_minute(speed) -> Column:
    """Speaking rate of the local engine: 200 words a minute times speed, truncated."""
    return (F.lit(200.0) * _col(speed)).try_cast("int")


def emotion_emoji(e) -> Column:
    return literal_map(EMOTION_EMOJI)[_col(e)]


def emotion_suffix(e) -> Column:
    return literal_map(EMOTION_SUFFIX)[_col(e)]


def mime_type(file_name) -> Column:
    """'audio/wav' for names ending in '.wav' (case-sensitive), else 'audio/mpeg'."""
    return F.when(_col(file_name).endswith(".wav"), "audio/wav").otherwise("audio/mpeg")
