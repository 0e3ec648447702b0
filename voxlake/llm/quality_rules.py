"""Rule-based quality filter: a table of thresholds compiled into Spark projections.

Every measure is an expression over one text, so a scan is enough: nothing is
shuffled, and no user function runs. A null text counts as empty; an empty text
has no words and fails the length rule. Repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "with", "be", "this",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "im", "ein", "zu", "auf", "nicht",
    "le", "la", "les", "des", "et", "est", "un", "une", "du", "en", "que", "dans", "de", "pour",
    "el", "los", "las", "del", "y", "que", "se", "por", "una", "con", "para", "no",
)


class Rule(NamedTuple):
    """A document fails when ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Rules of length and repetition that reject a text whatever else it holds.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
)

#: Rules on the make-up of a text.
STYLE_RULES = (
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbol_ratio", most=0.1),
    Rule("mark_ratio", most=0.25),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
)


def _window_hashes() -> Column:
    """A 64-bit hash of each run of three words."""
    return F.transform(F.sequence(F.lit(0), F.col("n_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))


def _covered(windows: Column) -> Column:
    """Words lying in a window that occurs at least twice; ``windows`` holds (hash, place) in order."""
    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["hash"] == y["hash"], F.lit(False))

    places = F.sort_array(F.filter(
        F.transform(windows, lambda w, k: F.when(
            same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)), w["at"])),
        lambda at: at.isNotNull()))
    return F.aggregate(
        places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + 3 - F.greatest(F.lit(0), done["end"] - at)).alias("words"), (at + 3).alias("end")),
        lambda done: done["words"])


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to."""
    spelled = dict.fromkeys([*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)])
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("_text", whole).withColumns({
        "_words": F.array_remove(F.split("_text", f"[{SPACE}]+"), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != ""),
        "n_symbols": F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long"),
        "n_marks": F.length(F.regexp_replace("_text", r"[^#*$%&|<>!?@^_=+~{}\[\]/\\]+", "")).cast("long"),
    }).withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_words": F.size("_words"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*spelled))),
    })
    # Most texts repeat no run of three words; only the others are sorted to find the words covered.
    hashed = counted.withColumn("_hashes", F.when(F.col("n_words") > 3, _window_hashes()))
    windows = hashed.withColumn("_windows", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return windows.withColumns({
        "n_repeat_words": F.coalesce(_covered(F.col("_windows")), F.lit(0)).cast("long"),
    }).withColumns({
        "n_words": F.col("n_words").cast("long"),
        "repeat_word_ratio": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "mark_ratio": F.col("n_marks") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }).drop("_text", "_words", "_lines", "_hashes", "_windows")


def broken(rules: tuple[Rule, ...]) -> Column:
    """Whether a row of measures breaks any of the rules."""
    tests = [F.lit(False)]
    for rule in rules:
        if rule.least is not None:
            tests.append(F.col(rule.measure) < rule.least)
        if rule.most is not None:
            tests.append(F.col(rule.measure) > rule.most)
    return F.array_contains(F.array(*tests), True)


def judge(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
          style: tuple[Rule, ...] = STYLE_RULES, text: str = "text") -> DataFrame:
    """All columns of ``docs``, which are kept as they are, with a struct ``rules`` of measures and verdicts.

    ``rules.base_failed`` tells whether a base rule is broken and ``rules.kept``
    whether no rule at all is. A column named ``rules`` is replaced.
    """
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{text}`").alias("text"))
    measured = measures(plain).drop("text")
    names = [c for c in measured.columns if c != "row"]
    judged = measured.withColumn("base_failed", broken(base)).withColumn(
        "kept", ~F.col("base_failed") & ~broken(style))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "rules"]
    return judged.select(*others, F.struct(*names, "base_failed", "kept").alias("rules"))
