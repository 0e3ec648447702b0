"""Judge web captures by the URL lists that were in force when they were fetched.

A list is a log of dated entries: from some time on, a domain or a path prefix
is ``block``, ``allow`` or ``none`` (taken off the list). Entries of one address
become validity intervals, kept together as one short history per address. Each
capture looks up its host, the host's parent domains and the prefixes of its
path, and takes the entry in force at its fetch time; the most specific address
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; empty where there is none. IPv6 keeps its brackets."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))
    return F.regexp_replace(host, r"\.$", "")


def entry_address(address: Column) -> Column:
    """A listed address as ``addresses`` writes it: the host in lower case, the path as it is, no empty segments."""
    parts = F.array_remove(F.split(address, "/"), "")
    return F.array_join(F.concat(F.array(F.lower(F.get(parts, F.lit(0)))), F.slice(parts, 2, F.size(parts))), "/")


def addresses(url: Column, depth: int) -> Column:
    """What an entry can call a URL, most general first: parent domains, the host, then its path prefixes.

    Prefixes have up to ``depth`` segments. IP addresses have no parent domains.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    numbered = host.startswith("[") | host.rlike(r"^[0-9]+(?:\.[0-9]+){3}$")
    least = F.when(numbered, F.size(labels)).otherwise(F.least(F.lit(2), F.size(labels)))
    domains = F.transform(F.sequence(least, F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    path = F.regexp_extract(url, r"^[^:]*://[^/?#]*([^?#]*)", 1)
    parts = F.slice(F.array_remove(F.split(path, "/"), ""), 1, depth)
    prefixes = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(domains, F.coalesce(prefixes, F.array().cast("array<string>")))))


def histories(entries: DataFrame) -> DataFrame:
    """One row per address with its ``spans``: intervals ``[since, until)`` and the ``action`` in force.

    Of several entries for the same moment, ``block`` wins over ``allow`` and that
    over ``none``. Entries without an address, time or known action are ignored.
    """
    strength = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(
        F.col("action") == "none", 0)
    dated = entries.select(entry_address(F.col("address")).alias("address"), F.col("listed_at").alias("since"),
                           strength.alias("strength")).filter(
        "address != '' and since is not null and strength is not null")
    single = dated.groupBy("address", "since").agg(F.max("strength").alias("strength"))
    lists = single.groupBy("address").agg(F.sort_array(F.collect_list(F.struct("since", "strength"))).alias("log"))
    return lists.select("address", F.transform("log", lambda e, k: F.struct(
        e["since"].alias("since"), F.get("log", k + 1)["since"].alias("until"),
        F.get(F.array(F.lit("none"), F.lit("allow"), F.lit("block")), e["strength"]).alias("action"))).alias("spans"))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) plus a struct ``listed``: ``address``, ``action``, ``since``.

    ``listed`` is null for a capture that no entry in force covers, and for one
    without a URL or fetch time. Every capture row is returned once, repeated
    ones too. A column named ``listed`` is replaced.
    """
    names = [c for c in captures.columns if c != "listed"]
    rows = captures.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                           F.struct("url", "fetched_at").alias("what"))
    # No prefix longer than the longest listed path can meet an entry.
    depth = entries.agg(F.max(F.size(F.split(entry_address(F.col("address")), "/")) - 1)).first()[0] or 0
    visits = rows.select("what").distinct().select(
        "what", F.posexplode(addresses(F.col("what.url"), max(0, depth))).alias("rank", "address"))
    # One history per address: a capture meets at most one row for each of its addresses.
    met = visits.join(histories(entries), "address").withColumn("span", F.get(F.filter(
        "spans", lambda s: (s["since"] <= F.col("what.fetched_at")) & (
            s["until"].isNull() | (F.col("what.fetched_at") < s["until"]))), F.lit(0)))
    best = met.filter("span is not null and span.action != 'none'").groupBy("what").agg(F.max(F.struct(
        "rank", "address", "span.action", "span.since")).alias("best"))
    same = F.col("r.what").eqNullSafe(F.col("b.what"))
    return rows.alias("r").join(best.alias("b"), same, "left").select(
        "row.*", F.when(F.col("best").isNotNull(), F.struct("best.address", "best.action", "best.since")).alias("listed"))
