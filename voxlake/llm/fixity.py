"""Find damage in replicas of web archives by comparing Merkle trees.

Every record is hashed once. Records lie in fixed byte ranges of their archive;
a range's hash covers the offsets and hashes of its records in order, and each
level above covers ``FAN`` neighbouring ranges, up to one root per archive.
Roots of two replicas are compared first, and only branches that differ are
followed down to the records. Ranges are set by offset, so a missing record
changes one branch, not all that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.session import run_folder

#: Bytes of an archive that the lowest ranges cover.
RANGE = 1 << 20
#: Ranges that one range of the next level covers.
FAN = 32


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``hash`` of every record from its ``content``; repeated rows count once.

    A record with null content has a hash of its own. Rows without an archive or
    an offset cannot be placed and are left out.
    """
    content = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null"))
    return records.filter("archive is not null and offset is not null").select(
        "archive", F.col("offset").cast("long").alias("offset"), content.alias("hash")).distinct()


def _level(children: DataFrame, width: int) -> DataFrame:
    """Combine (archive, place, hash) rows into ranges ``width`` places wide."""
    combined = F.sha2(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda c: F.concat_ws(":", c["place"], c["hash"])), ","), 256)
    return children.groupBy("archive", F.floor(F.col("place") / width).alias("above")).agg(
        combined.alias("hash")).withColumnRenamed("above", "place")


def _below(parents: DataFrame, children: DataFrame, width: int) -> DataFrame:
    """The ``children`` that lie in one of the ``parents``."""
    above = parents.select("archive", F.col("place").alias("above"))
    return children.withColumn("above", F.floor(F.col("place") / width)).join(
        above, ["archive", "above"], "left_semi").drop("above")


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Ranges whose hashes differ, or that one side lacks."""
    both = one.withColumnRenamed("hash", "a").join(other.withColumnRenamed("hash", "b"), ["archive", "place"], "full")
    return both.filter("not (a <=> b)")


def _damaged_offsets(one: DataFrame, other: DataFrame) -> DataFrame:
    """Offsets at which a replica has a record that the other lacks there, with the kind of ``damage``."""
    sides = one.withColumn("first", F.lit(True)).join(other.withColumn("second", F.lit(True)), ["archive", "place", "hash"], "full")
    lost, added = F.count("first") > 0, F.count("second") > 0
    return sides.filter("first is null or second is null").groupBy("archive", F.col("place").alias("offset")).agg(
        F.when(lost & added, "changed").when(lost, "missing").otherwise("extra").alias("damage"))


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that differ between two replicas (``archive``, ``offset``, ``content``).

    Returns ``archive``, ``offset`` and ``damage``: ``changed``, ``missing`` (only
    the first replica has the record) or ``extra`` (only the second has it). An
    offset is named once, even if several records lie there; those that both
    replicas have there do not count. Equal or empty replicas give no rows.
    """
    spark = one.sparkSession
    folder = run_folder(spark, "fixity")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    records = [kept(record_hashes(x), f"records-{k}") for k, x in enumerate((one, other))]
    levels = [[r.withColumnRenamed("offset", "place") for r in records]]
    last = max(r.agg(F.max("offset")).first()[0] or 0 for r in records)
    width = RANGE
    while True:
        levels.append([kept(_level(x, width), f"level-{len(levels)}-{k}") for k, x in enumerate(levels[-1])])
        last, width = last // width, FAN
        if last == 0:
            break
    differing = kept(_differing(*levels[-1]).select("archive", "place"), f"differing-{len(levels) - 1}")
    for depth in range(len(levels) - 2, 0, -1):
        found = _differing(*[_below(differing, x, FAN) for x in levels[depth]])
        differing = kept(found.select("archive", "place"), f"differing-{depth}")
    return _damaged_offsets(*[_below(differing, x, RANGE) for x in levels[0]])
