"""Pack token sequences of a fixed length by cutting-stock column generation.

Documents are tokenized, ended by a separator token and cut into pieces no
longer than a sequence. Piece lengths, rounded up to ``GRAIN`` tokens, form a
histogram. A linear program chooses how often each pattern of lengths fills a
sequence; a knapsack over the current prices proposes new patterns until none
saves more than ``GAP``. Rounded-down pattern counts cover nearly all pieces, and
patterns filled largest piece first cover the rest. Within a length class,
pieces are numbered, and the numbers say which sequence each piece joins.

Only the histogram, which has at most ``capacity / GRAIN`` rows, reaches the
driver. A null or empty text gives one piece that holds just the separator.
Repeated rows are packed each for itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.llm.text_arrays import WordTokenizer, small_batches, tokenizer_path
from voxlake.session import run_folder

CAPACITY = 4096
SEPARATOR = 2
#: Lengths are told apart to this many tokens, which bounds the padding a piece can cause.
GRAIN = 8
#: The linear program stops when its patterns need at most this share more sequences than any others could.
GAP = 0.001


class Packing(NamedTuple):
    """``pieces`` holds the tokens, ``places`` where each piece goes; ``cell`` and ``number`` name a piece in both."""

    pieces: DataFrame
    places: DataFrame


def cut_documents(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``.

    ``ids`` are unsigned little-endian 32-bit numbers. ``cell`` is the task that
    made the piece, ``number`` its place there, ``size`` its length class and
    ``rank`` its place in that class and cell.
    """
    path = tokenizer_path(folder)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        from pyspark import TaskContext
        cell = TaskContext.get().partitionId()
        tokenizer = WordTokenizer(path)
        seen, done = np.zeros(-(-capacity // GRAIN) + 1, np.int64), 0
        for batch in small_batches(batches):
            flat, offsets = tokenizer.encode(batch.column("text"))
            flat = np.insert(flat, offsets[1:], SEPARATOR).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            totals = np.diff(offsets)
            counts = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
            length = np.minimum(capacity, totals[row] - start)
            size = -(-length // GRAIN)
            order = np.argsort(size, kind="stable")
            first = np.searchsorted(size[order], size[order])
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - first
            rank += seen[size]
            seen += np.bincount(size, minlength=len(seen))
            ends = np.append(offsets[:-1][row] + start, len(flat)) * 4
            ids = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(totals[row]),
                ids.cast(pa.binary()), pa.array(np.full(len(row), cell, np.int64)),
                pa.array(np.arange(done, done + len(row))), pa.array(size), pa.array(rank),
            ], names=["doc_id", "start", "length", "doc_tokens", "ids", "cell", "number", "size", "rank"])
            done += len(row)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, cell long, number long, "
             "size long, rank long")


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1 to ``room`` that fits, by dynamic programming."""
    value, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for w in range(1, room + 1):
        gains = prices[1:w + 1] + value[w - 1::-1] if w > 1 else prices[1:2] + value[:1]
        k = int(gains.argmax())
        if gains[k] > value[w - 1]:
            value[w], taken[w] = gains[k], k + 1
        else:
            value[w] = value[w - 1]
    counts, w = np.zeros(room + 1, np.int64), room
    while w > 0:
        if taken[w]:
            counts[taken[w]] += 1
            w -= taken[w]
        else:
            w -= 1
    return float(value[room]), counts


def patterns(histogram: dict[int, int], room: int, gap: float = GAP, steps: int = 4000) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use them, covering the histogram exactly."""
    sizes = np.array(sorted(k for k, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[k] for k in sizes], np.float64)
    basis = np.diag(room // sizes).astype(np.float64)
    inverse = np.diag(1 / (room // sizes))
    use = inverse @ demand
    for _ in range(steps):
        duals = inverse.sum(axis=0)
        prices = np.full(room + 1, -1.0)
        prices[sizes] = duals
        best, counts = _best_pattern(prices, room)
        if best <= 1 + gap:
            break
        column = counts[sizes].astype(np.float64)
        move = inverse @ column
        ratios = np.full(len(use), np.inf)
        np.divide(use, move, out=ratios, where=move > 1e-9)
        out = int(ratios.argmin())
        use -= ratios[out] * move
        use[out] = ratios[out]
        use = np.maximum(use, 0)
        basis[:, out] = column
        inverse[out] /= move[out]
        others = np.arange(len(use)) != out
        inverse[others] -= np.outer(move[others], inverse[out])
    left = demand.astype(np.int64)
    chosen = []
    for k in np.argsort(-use, kind="stable"):
        column = basis[:, k].astype(np.int64)
        times = int(min(np.floor(use[k] + 1e-6), (left[column > 0] // column[column > 0]).min()))
        if times > 0:
            left -= times * column
            chosen.append(({int(sizes[j]): int(column[j]) for j in np.flatnonzero(column)}, times))
    while left.any():
        column, free = np.zeros(len(sizes), np.int64), room
        for j in range(len(sizes) - 1, -1, -1):
            column[j] = min(left[j], free // sizes[j])
            free -= column[j] * sizes[j]
        times = int((left[column > 0] // column[column > 0]).min())
        left -= times * column
        chosen.append(({int(sizes[j]): int(column[j]) for j in np.flatnonzero(column)}, times))
    return chosen


def _segments(chosen: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks go to which sequences: size, first and last rank, pieces a sequence, first sequence."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in chosen:
        for size, each in pattern.items():
            begin = used.get(size, 0)
            used[size] = begin + each * times
            rows.append((size, begin, used[size] - 1, each, sequence))
        sequence += times
    return rows


def pack(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> Packing:
    """Cut, tokenize and place all documents (columns ``doc_id`` and ``text``; others are ignored).

    ``places`` has ``cell``, ``number``, ``sequence_id`` and ``offset``. Pieces of
    a sequence follow each other from offset 0 without gaps.
    """
    spark = docs.sparkSession
    out = run_folder(spark, "token-pieces")
    cut_documents(docs, folder, capacity).write.option("compression", "zstd").parquet(out)
    pieces = spark.read.parquet(out)
    cells = pieces.groupBy("size", "cell").agg(F.count("*").alias("n"))
    histogram = {r["size"]: r["n"] for r in cells.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    segments = spark.createDataFrame(
        _segments(patterns(histogram, capacity // GRAIN)),
        "size long, first long, last long, each long, sequence long")
    before = Window.partitionBy("size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("size", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    ranked = pieces.select("cell", "number", "size", "rank", "length").join(starts, ["size", "cell"]).withColumn(
        "rank", F.col("rank") + F.col("begin"))
    # At most a few patterns for each length class, whatever the number of documents.
    placed = ranked.join(F.broadcast(segments.withColumnRenamed("size", "of")), (
        F.col("size") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")))
    slot = F.col("rank") - F.col("first")
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "slot").rowsBetween(
        Window.unboundedPreceding, -1)
    places = placed.select(
        "cell", "number", "size", "length", (slot % F.col("each")).alias("slot"),
        (F.col("sequence") + F.floor(slot / F.col("each"))).alias("sequence_id"),
    ).select("cell", "number", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return Packing(pieces.drop("size", "rank"), places)


def placed_pieces(packing: Packing) -> DataFrame:
    """Each piece with its tokens, sequence and offset: what a trainer reads."""
    return packing.pieces.join(packing.places, ["cell", "number"]).drop("cell", "number")
