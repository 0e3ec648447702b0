"""Personal data in texts: strict patterns, and further spans by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always stay. Looser patterns propose more candidates.
Three labelers vote on every span: its strict form, a gazetteer (top-level
domains, card issuers, address blocks, calling codes) and the words before it.
Expectation-maximisation over the counts of each combination of votes estimates
how reliable each labeler is, and a naive Bayes span classifier is trained on
the resulting soft labels. Candidates it accepts are added to the strict spans.

Everything that touches texts is a Spark expression. Only one row per distinct
combination of votes and features, a number bounded by the features' ranges,
reaches the driver. Offsets are in code points, ends exclusive. A null text
counts as empty and has no spans.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats keep long runs of letters or digits linear: a match starts
# where a run starts, or where the match before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?"
               r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++")
LOOSE_NUMBER = r"(?<![A-Za-z0-9.+=-])(?:\([0-9]{2,5}\)\x20?)?[0-9]{2,}+(?:[\x20.-][0-9]{2,}+)*+(?![A-Za-z0-9=])"

#: Top-level domains: those of countries have two letters, and these are the common other ones.
DOMAINS = ("[a-z]{2}", "com", "org", "net", "edu", "gov", "mil", "int", "arpa", "info", "biz", "name", "pro", "aero", "coop",
           "museum", "jobs", "mobi", "travel", "tel", "cat", "asia", "post", "xxx", "app", "blog", "cloud", "dev", "email",
           "global", "group", "live", "media", "news", "online", "page", "shop", "site", "space", "store", "tech", "world", "xyz")
#: Country calling codes in use.
CALLING_CODES = ("1|7|2(?:0|7|1[1-368]|[2346][0-9]|5[0-8]|9[01789])|3(?:[0-469]|5[0-9]|7[0-8]|8[0-35-79])|4(?:[013-9]|2[013])|"
                 "5(?:[1-8]|0[0-9]|9[0-9])|6(?:[0-6]|7[02-9]|8[0-35-9]|9[0-2])|8(?:[1246]|0[08]|5[0-36]|7[0-38]|8[0-368])|"
                 "9(?:[0-58]|6[0-8]|7[0-79]|9[2-689])")
#: First digits that card issuers use.
ISSUERS = "4|5[0-8]|2[2-7]|3[0-9]|6[0-9]|9[0-9]|81|1"
#: Blocks of addresses that are private, reserved or for several receivers.
UNROUTED = r"0\.|10\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.(?:168|0\.[02])\.|198\.(?:1[89]|51\.100)\.|203\.0\.113\.|22[4-9]\.|2[3-5][0-9]\."
CUES = ("mail", "contact", "write to", "phone", "tel", "call", "fax", "mobile", "card", "visa", "credit",
        "address", "host", "server", "telefon", "teléfono", "téléphone", "tarjeta", "karte", "carte")
COUNTER_CUES = ("version", "isbn", "order", "invoice", "page", "figure", "section", "id", "no.", "nr.")
#: Characters before a span in which its context is sought.
CONTEXT = 24
SPAN = "array<struct<kind:int,start:int,end:int,text:string>>"


def _located(text: Column, pattern: str, kind: int) -> Column:
    """Each match of ``pattern``, leftmost first, with its place."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(hits: Column, gaps: Column) -> Column:
        ends = F.aggregate(
            F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit)),
            F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.transform(F.arrays_zip(hits.alias("hit"), F.slice(ends, 2, F.size(hits)).alias("end")), lambda x: F.struct(
            F.lit(kind).alias("kind"), (x["end"] - F.length(x["hit"])).alias("start"),
            x["end"].alias("end"), x["hit"].alias("text")))

    # The inner functions see the matches as a variable, so the search runs once.
    spans = F.transform(F.array(found), lambda hits: F.when(
        F.size(hits) > 0, placed(hits, F.split(text, pattern))).otherwise(F.array().cast(SPAN)))
    return F.get(spans, 0)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of a card number."""
    def part(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 1, double).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + part(i))
    return total % 10 == 0


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & _luhn(_digits(match))


def _ip(match: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return match.rlike(rf"^{byte}(?:\.{byte}){{3}}$")


def strict_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind by its strict pattern and check."""
    none = F.array().cast(SPAN)
    return {
        "email": F.when(F.contains(text, F.lit("@")), _located(text, EMAIL, 0)).otherwise(none),
        "ip": F.filter(_located(text, IP, 1), lambda s: _ip(s["text"])),
        "card": F.filter(_located(text, CARD, 2), lambda s: _card(s["text"])),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            _located(text, PHONE, 3), lambda s: F.length(_digits(s["text"])).between(9, 15))).otherwise(none),
    }


def _loose_spans(text: Column) -> Column:
    """Further candidates: written-out addresses, and numbers as long as a phone's or card's."""
    def numbered(span: Column) -> Column:
        size = F.length(_digits(span["text"]))
        return span.withField("kind", F.when(size >= 13, 2).otherwise(3))

    numbers = F.filter(_located(text, LOOSE_NUMBER, 3), lambda s: F.length(_digits(s["text"])).between(7, 19))
    written = F.when(text.rlike(r"[(\[]at[)\]]"), _located(text, LOOSE_EMAIL, 0)).otherwise(F.array().cast(SPAN))
    return F.concat(written, F.transform(numbers, numbered))


def _judged(spans: Column, text: Column, strict: bool) -> Column:
    """Each span with its labelers' votes (1 yes, 0 no, -1 none) and the features of the classifier."""
    def one(span: Column) -> Column:
        match, digits = span["text"], _digits(span["text"])
        begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.lower(F.substring(text, begin + 1, span["start"] - begin))
        known = (
            F.when(span["kind"] == 0, F.lower(match).rlike(rf"(?:\.|dot[)\]]\x20?)(?:{'|'.join(DOMAINS)})$"))
            .when(span["kind"] == 1, ~match.rlike(f"^(?:{UNROUTED})"))
            .when(span["kind"] == 2, digits.rlike(f"^(?:{ISSUERS})") & F.when(
                F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .otherwise(match.rlike(rf"^(?:\+(?:{CALLING_CODES})|00(?:{CALLING_CODES})[\x20.-]|0[1-9][0-9]+[\x20.-]|\([2-9][0-9]{2}\)|[2-9][0-9]{2}[\x20.-][0-9]{3}[\x20.-][0-9]{4}$)")))
        context = F.when(before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(COUNTER_CUES)})[^a-z0-9]*$"), 0).when(
            before.rlike(rf"(?:{'|'.join(CUES)})[^0-9]*$"), 1).otherwise(-1)
        return F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.lit(int(strict)).alias("form"), known.cast("int").alias("known"), context.alias("context"),
            F.least(F.length(digits), F.lit(20)).alias("digits"),
            match.rlike(r"[\x20().-]").cast("int").alias("parted"))

    return F.transform(spans, one)


VOTES = ("form", "known", "context")
FEATURES = ("known", "context", "digits", "parted")


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns as ``row``, with arrays ``strict`` and ``loose`` of judged spans that do not overlap."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), whole.alias("text"))
    placed = plain.withColumns(strict_spans(F.col("text"))).withColumn("loose", _loose_spans(F.col("text")))
    joined = placed.withColumn("strict", F.concat(*KINDS)).withColumn("loose", F.filter(
        "loose", lambda s: ~F.exists("strict", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    return joined.select("row", "text", _judged(F.col("strict"), F.col("text"), True).alias("strict"),
                         _judged(F.col("loose"), F.col("text"), False).alias("loose"))


def reliabilities(counts: list[dict], rounds: int = 60) -> list[float]:
    """Expectation-maximisation: the probability that each combination of votes marks personal data.

    ``counts`` has one entry per combination, with its ``kind``, votes and
    number of spans ``n``. Each labeler has its own hit and false-alarm rates
    for each kind; a labeler that abstains says nothing.
    """
    belief = [0.9 if c["form"] == 1 else 0.2 for c in counts]
    for _ in range(rounds):
        says = defaultdict(lambda: [1.0, 1.0, 1.0, 1.0])  # yes and no votes on true, then on false spans
        share = defaultdict(lambda: [1.0, 1.0])
        for c, p in zip(counts, belief):
            share[c["kind"]][0] += p * c["n"]
            share[c["kind"]][1] += (1 - p) * c["n"]
            for v in VOTES:
                if c[v] >= 0:
                    cell = says[c["kind"], v]
                    cell[1 - c[v]] += p * c["n"]
                    cell[3 - c[v]] += (1 - p) * c["n"]
        for k, c in enumerate(counts):
            odds = math.log(share[c["kind"]][0] / share[c["kind"]][1])
            for v in VOTES:
                if c[v] >= 0:
                    yes, no, wrong_yes, wrong_no = says[c["kind"], v]
                    hit, alarm = yes / (yes + no), wrong_yes / (wrong_yes + wrong_no)
                    odds += math.log(hit / alarm) if c[v] else math.log((1 - hit) / (1 - alarm))
            belief[k] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train(found: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, by ``kind`` and by ``kind|feature|value``, from all judged spans."""
    spans = found.select(F.explode(F.concat("strict", "loose")).alias("s"))
    keys = ["kind", *dict.fromkeys(VOTES + FEATURES)]
    counts = [r.asDict() for r in spans.groupBy(*[F.col("s")[k].alias(k) for k in keys]).agg(
        F.count("*").alias("n")).orderBy(*keys).collect()]
    mass: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
    for c, p in zip(counts, reliabilities(counts)):
        for key in ((c["kind"],), *((c["kind"], f, c[f]) for f in FEATURES)):
            mass[key][0] += p * c["n"]
            mass[key][1] += (1 - p) * c["n"]
    weights = {}
    for key, (yes, no) in mass.items():
        base = (1.0, 1.0) if len(key) == 1 else mass[key[:1]]
        weights["|".join(map(str, key))] = math.log(yes / base[0]) - math.log(no / base[1])
    return weights


def _accepted(span: Column, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(False)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    parts = [F.concat_ws("|", span["kind"], F.lit(f), span[f]) for f in FEATURES]
    score = sum((F.coalesce(F.try_element_at(table, p), F.lit(0.0)) for p in parts),
                F.coalesce(F.try_element_at(table, span["kind"].cast("string")), F.lit(0.0)))
    return score > 0


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with a struct ``personal`` of span arrays ``strict`` and ``added``.

    A span has ``kind`` (a place in ``KINDS``), ``start`` and ``end``. Spans are
    in order of kind, then start. A column named ``personal`` is replaced.
    Repeated rows get the same spans.
    """
    found = candidates(docs, text)
    weights = train(found)

    def bare(spans: Column) -> Column:
        return F.sort_array(F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "personal"]
    return found.select(*others, F.struct(
        bare(F.col("strict")).alias("strict"),
        bare(F.filter("loose", lambda s: _accepted(s, weights))).alias("added")).alias("personal"))


def count_of(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; other texts stay as they are."""
    found = find(docs, text)
    whole, names = F.col(f"`{text}`"), F.array(*[F.lit(f"<{k}>") for k in KINDS])
    spans = F.array_sort(F.transform(F.concat("personal.strict", "personal.added"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    cut = F.aggregate(
        spans, F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            F.concat(done["parts"], F.array(
                F.substring(whole, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))).alias("parts"),
            s["end"].alias("at"))).otherwise(F.struct(
                done["parts"].alias("parts"), F.greatest(done["at"], s["end"]).alias("at"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
    clean = F.when(F.size(spans) > 0, cut).otherwise(whole)
    return found.withColumn(text, clean).select(*[F.col(f"`{c}`") for c in docs.columns])
