"""The installed voice catalog and how requested voice names resolve to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions.rows import keep_rows

DEFAULT_VOICE = "female"


def voice_catalog(voices: DataFrame) -> DataFrame:
    """Catalog entries: name defaults to 'Voice<index>', id to the index; even is female."""
    idx = F.col("voice_index")
    return voices.select(
        idx.alias("voice_index"),
        F.coalesce(F.col("voice_id"), idx.cast("string")).alias("voice_id"),
        F.coalesce(F.col("voice_name"), F.concat(F.lit("Voice"), idx.cast("string"))).alias("voice_name"),
        F.when(idx % 2 == 0, "female").otherwise("male").alias("gender"))


def requested_voices(requests: DataFrame) -> DataFrame:
    """Distinct string values of the payload field ``voice``, plus the default."""
    v = J.single_json("payload")
    fv = J.field(v, "voice", "variant")
    asked = keep_rows(requests.select(F.when(J.json_type(fv) == "string",
                                             F.try_variant_get(fv, "$", "string")).alias("requested_voice")),
                      F.col("requested_voice").isNotNull())
    default = asked.sparkSession.createDataFrame([(DEFAULT_VOICE,)], "requested_voice string")
    return asked.unionByName(default).distinct()


def _substrings(c):
    """All substrings of a string column, including '' (as an array)."""
    n = F.length(c)
    starts = F.sequence(F.lit(0), n)
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(c, i + 1, j - i)))))


FALLBACK_KEY = "\u0000fallback"  # lookup key that only voice 0 carries; no request can hold it


def resolve_voices(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each requested value to the lowest-index voice whose gender or name contains it.

    Matching ignores case; with no match the voice with index 0 is used, so
    'male' resolves to voice 0 because 'female' contains it. Containment is
    turned into an equality join: every catalog entry is listed under each
    lower-cased substring of its name and gender (the installed voice list is
    a handful of short names), and each requested value looks up its own
    lower-cased text plus a fallback key held only by voice 0. The smallest
    (is fallback, index) pair wins. An empty catalog fails the job.
    """
    if catalog.limit(1).count() == 0:
        raise ValueError("the voice catalog is empty")
    v = F.struct("voice_index", "voice_id", "voice_name", "gender")
    keys = F.array_union(_substrings(F.lower("voice_name")), _substrings(F.lower("gender")))
    keys = F.when(F.col("voice_index") == 0, F.array_union(keys, F.array(F.lit(FALLBACK_KEY)))) \
        .otherwise(keys)
    index = catalog.select(v.alias("v"), F.explode(keys).alias("key"))
    lookups = requested.select(
        "requested_voice",
        F.inline(F.array(F.struct(F.lower("requested_voice").alias("key"), F.lit(False).alias("fallback")),
                         F.struct(F.lit(FALLBACK_KEY).alias("key"), F.lit(True).alias("fallback")))))
    best = F.min(F.struct("fallback", "v"))
    return (lookups.join(index, "key").groupBy("requested_voice").agg(best.alias("b"))
            .select("requested_voice", "b.v.voice_index", "b.v.voice_id", "b.v.voice_name",
                    "b.v.gender"))


def voice_usage_by_language(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Successful requests per language and the installed voice their voice name resolves to.

    Shows, for example, how many requests asking for 'male' were spoken by a
    female voice, per language. Only the distinct voice names are resolved;
    the answer is joined back on the name.
    """
    ok = outcomes.filter(F.col("reason") == "ok").select("language", "voice")
    per = ok.groupBy("language", "voice").agg(F.count(F.lit(1)).alias("requests"))
    names = per.select(F.col("voice").alias("requested_voice")).distinct()
    resolved = resolve_voices(names, catalog)
    return (per.join(resolved, per["voice"] == resolved["requested_voice"], "left")
            .select("language", F.col("voice").alias("requested_voice"), "voice_index",
                    "voice_name", "gender", "requests"))
