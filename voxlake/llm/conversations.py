"""Repairing the order of roles in conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
by turns, ending with the assistant. Turns can be kept (free), given another role
(1), deleted (2, a must for blank and repeated ones) or inserted without text (5);
a turn whose text breaks off costs 5 more unless it goes. Of the cheapest repairs,
the one whose edits come first as text (D, I, K, R) is taken.

Turns are sorted across the whole table, so a conversation of any length is spread
over many tasks. Only one letter for each turn is brought together, which says all
that the search needs to know; its edits then go back to the turns in blocks.

A missing role or text counts as one space. Turns without a number come first;
equal numbers are ordered by role, then text. Rows without ``conv_id`` form one
conversation. Repeated rows are repeated turns. Other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.session import run_folder

KEPT, REROLED, DELETED, INSERTED, BROKEN_OFF = 0, 1, 2, 5, 5
ROLES = "suax"  # system, user, assistant, any other
FAULTS = "-bdt"  # none, blank, duplicate, truncated
#: One letter for each role and fault.
CODES = "".join(chr(ord("A") + n) for n in range(len(ROLES) * len(FAULTS)))
#: The last role of a conversation so far ("" at its start) and those that may follow.
FOLLOWING = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SPOKEN = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns that one search covers; a longer conversation is searched part by part.
PART = 256
#: Turns whose edits are stored and joined together.
BLOCK = 4096


def _choices(code: str, last: str) -> Iterator[tuple[str, int, str]]:
    """The edits of a turn after a turn of role ``last``: letter, cost and the role that is then last."""
    role, fault = ROLES[CODES.index(code) // len(FAULTS)], FAULTS[CODES.index(code) % len(FAULTS)]
    yield "D", DELETED, last
    if fault in "bd":
        return
    extra = BROKEN_OFF if fault == "t" else 0
    if role in FOLLOWING[last]:
        yield "K", KEPT + extra, role
    if role != SPOKEN[last]:
        yield "R", REROLED + extra, SPOKEN[last]


CHOICES = {(code, last): tuple(_choices(code, last)) for code in CODES for last in FOLLOWING}


def _with_insertions(costs: dict[str, int]) -> dict[str, int]:
    """The least costs when turns may be inserted first; more than two in a row never help."""
    one = {last: min(costs[last], INSERTED + costs[SPOKEN[last]]) for last in costs}
    return {last: min(costs[last], INSERTED + one[SPOKEN[last]]) for last in costs}


def suffix_bounds(codes: str) -> list[dict[str, int]]:
    """For each turn and each role before it, what the rest of the conversation costs at least."""
    bounds = [_with_insertions({"": 0, "s": 1 << 60, "u": 1 << 60, "a": 0})]
    for code in reversed(codes):
        after = bounds[-1]
        bounds.append(_with_insertions({
            last: min(cost + after[now] for _, cost, now in CHOICES[code, last]) for last in FOLLOWING}))
    return bounds[::-1]


def _search(codes: str, bounds: list[dict[str, int]], last: str) -> tuple[str, str]:
    """The edits of a part's turns and the role after them, by depth-first branch and bound.

    An open node is a place in the part, the role before it and the way there. It
    is dropped if its cost and bound can't beat the best whole way found so far,
    or if a way at least as good has come to the same place and role.
    """
    stack = [(0, "", 0, last)]  # cost so far, edits so far, place, role before it
    best, end = (1 << 62, ""), last
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    while stack:
        cost, edits, place, last = stack.pop()
        if (cost + bounds[place][last], edits) >= best or reached.get((place, last), (1 << 62, "")) <= (cost, edits):
            continue
        reached[place, last] = cost, edits
        if place == len(codes) and edits[-1:] != "I":
            best, end = (cost + bounds[place][last], edits), last
            continue
        if place == len(codes):
            continue
        ways = [(cost + c, edits + letter, place + 1, now) for letter, c, now in CHOICES[codes[place], last]]
        if edits[-2:] != "II":
            ways.append((cost + INSERTED, edits + "I", place, SPOKEN[last]))
        # The most promising way is tried first, that is put on the stack last.
        stack += sorted(ways, key=lambda way: (way[0] + bounds[way[2]][way[3]], way[1]), reverse=True)
    return best[1], end


def repair_codes(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given as one of ``CODES`` for each turn."""
    bounds, last, parts = suffix_bounds(codes), "", []
    for begin in range(0, len(codes), PART):
        # The bounds are exact, so that the parts' best ways make the best way together.
        edits, last = _search(codes[begin:begin + PART], bounds[begin:begin + PART + 1], last)
        parts.append(edits)
    parts.append({"s": "II", "u": "I"}.get(last, ""))
    return bounds[0][""], "".join(parts)


@lru_cache(100_000)
def repair_short(codes: str) -> tuple[int, str]:
    """As ``repair_codes``, remembering results: short conversations look much alike."""
    return repair_codes(codes)


def outcomes(codes: str, edits: str) -> list[str]:
    """For each turn, its edits and the roles that they make, such as ``IKua``; insertions at the end go to the last turn."""
    parts, last, letters, roles, turn = [], "", "", "", 0
    for letter in edits:
        if letter == "K":
            last = ROLES[CODES.index(codes[turn]) // len(FAULTS)]
        elif letter != "D":
            last = SPOKEN[last]
        letters, roles = letters + letter, roles + ("-" if letter == "D" else last)
        if letter != "I":
            parts.append(letters + roles)
            letters, roles, turn = "", "", turn + 1
    if letters:
        half = len(parts[-1]) // 2
        parts[-1] = parts[-1][:half] + letters + parts[-1][half:] + roles
    return parts


@dataclass(frozen=True)
class Repair:
    """``turns``: the repaired conversations; ``report``: one row for each conversation with what was wrong."""

    turns: DataFrame
    report: DataFrame


def _coded(turns: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All turns with their ``place`` in the sorted table, and the letter of each."""
    spark = turns.sparkSession
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted")
    role = F.col("role")
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    marked = placed.select(
        "conv_id", "turn", "place", initial.alias("initial"), F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("content"),
        F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")).alias("full"),
        F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")).alias("ended"))
    # The first turn with a content is the original; counting from there needs no common text in one task.
    first = marked.filter("full").groupBy("conv_id", "content").agg(
        F.min("place").alias("place"), F.count("*").alias("n")).filter("n > 1").select("conv_id", "content", "place")
    repeated = marked.alias("m").join(first.alias("f"), F.col("m.conv_id").eqNullSafe(F.col("f.conv_id")) & (
        F.col("m.content") == F.col("f.content")) & (F.col("m.place") > F.col("f.place")), "left")
    fault = F.when(~F.col("full"), 1).when(F.col("f.place").isNotNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    code = F.substring(F.lit(CODES), F.col("initial") * len(FAULTS) + fault + 1, F.lit(1))
    repeated.select("m.conv_id", "turn", "m.place", code.alias("code")).write.parquet(f"{folder}/coded")
    return placed, spark.read.parquet(f"{folder}/coded")


def repair(turns: DataFrame) -> Repair:
    """Repair all conversations of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    The repaired turns have ``conv_id``, ``place`` and ``step`` (their order),
    ``edit``, ``role``, ``text`` and the original ``turn`` (null if inserted). The report
    has each conversation's missing turn numbers (``gaps``), its ``blank``, ``duplicate`` and
    ``truncated`` turns, its ``illegal`` neighbours of roles, the ``cost`` and all edits (``audit``).
    """
    placed, coded = _coded(turns, run_folder(turns.sparkSession, "conversations"))
    blocks = coded.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns")).select(
        "conv_id", F.struct(F.col("turns.place")[0].alias("place"), F.array_join("turns.code", "").alias("codes")).alias("part"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).withColumn(
        "codes", F.array_join("parts.codes", ""))

    def solved(batches):
        classes = [{ord(c): group[n // size % len(group)] for n, c in enumerate(CODES)}
                   for group, size in ((ROLES, len(FAULTS)), (FAULTS, 1))]
        for batch in batches:
            rows = []
            for codes in batch.column("codes").to_pylist():
                cost, audit = (repair_short if len(codes) <= 64 else repair_codes)(codes)
                roles, faults = (codes.translate(c) for c in classes)
                rows.append((*(faults.count(f) for f in FAULTS[1:]),
                             len(codes) - 1 - sum(roles.count(pair) for pair in ("su", "ua", "au")), cost, audit))
            columns = [pa.array(c, pa.string() if n == 5 else pa.int64()) for n, c in enumerate(zip(*rows))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("parts"), batch.column("codes"),
                                                  *columns], names=[*batch.schema.names, *NUMBERS, "audit"])

    kinds = whole.schema
    report = whole.mapInArrow(solved, ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in kinds] + [f"{n} long" for n in NUMBERS] + ["audit string"]))
    folder = run_folder(turns.sparkSession, "conversations")
    report.write.parquet(folder)
    report = turns.sparkSession.read.parquet(folder)

    def edited(batches):
        for batch in batches:
            places, made = [], []
            for parts, codes, audit in zip(*(batch.column(c).to_pylist() for c in ("parts", "codes", "audit"))):
                made += outcomes(codes, audit)
                places += [np.arange(part["place"], part["place"] + len(part["codes"])) for part in parts]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(made)], names=["place", "made"])

    half = (F.length("made") / 2).cast("int")
    steps = placed.join(report.select("parts", "codes", "audit").mapInArrow(edited, "place long, made string"), "place").select(
        "conv_id", "place", "turn", "role", "text", F.posexplode(F.arrays_zip(
            F.split(F.substring("made", F.lit(1), half), "").alias("edit"),
            F.split(F.substring("made", half + 1, half), "").alias("now"))).alias("step", "e"))
    new, inserted = F.when(F.col("e.now") == "u", "user").otherwise("assistant"), F.col("e.edit") == "I"
    repaired = steps.filter("e.edit != 'D'").select(
        "conv_id", "place", "step", F.col("e.edit").alias("edit"),
        F.when(F.col("e.edit") == "K", F.col("role")).otherwise(new).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.when(~inserted, F.col("turn")).alias("turn"))
    gaps = coded.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return Repair(repaired, report.alias("r").join(gaps.alias("g"), F.col("r.conv_id").eqNullSafe(F.col("g.conv_id"))).select(
        "r.conv_id", "gaps", *NUMBERS, "audit"))


NUMBERS = ("blank", "duplicate", "truncated", "illegal", "cost")
