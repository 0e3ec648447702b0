"""Approximate nearest neighbours by counting collisions in sorted projections.

Every shard projects its vectors on random lines and sorts each line. A query opens
a window around its own place on every line and widens all windows together, as if
it hashed everything anew with wider buckets. Vectors inside enough of the windows
are compared with the query exactly. The search ends when the windows are as wide as
the distance of the k-th best vector found: nearer ones have very likely been seen.

The largest inner product is sought. Vectors get one more component that gives them
all the same length, so that it belongs to the least distance from the query.
"""

from __future__ import annotations

from functools import cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines in every shard, and the share of vectors at a window's own distance that have to be seen.
LINES = 16
SEEN = 0.95
#: Vectors a shard holds on average. Queries go to all shards, so larger shards move fewer rows.
SHARD = 40_000
#: Queries whose candidates are compared together.
TOGETHER = 64
#: Half the width of the first windows, in lengths of a vector.
FIRST_RADIUS = 0.125
#: How many times wider the windows get until k vectors are found.
WIDER = 4


def collision_threshold(lines: int = LINES, seen: float = SEEN) -> int:
    """In how many windows a vector must lie, so that a share ``seen`` of those at the windows' distance pass."""
    inside = erf(1 / sqrt(2))
    chance = [comb(lines, n) * inside**n * (1 - inside) ** (lines - n) for n in range(lines + 1)]
    return max(n for n in range(1, lines + 1) if n == 1 or sum(chance[n:]) >= seen)


@cache
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((LINES, size))


class ProjectionIndex:
    """The sorted lines of one shard's vectors; ``ids`` are distinct and in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        scaled = vectors.astype(np.float64) / longest
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        directions = _directions(vectors.shape[1] + 1)
        places = directions[:, :-1] @ scaled.T + np.outer(directions[:, -1], rest)
        order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, order, axis=1)
        # Each vector's place on each line, in steps of a 256th of all vectors: a window is a range of steps.
        self.steps = np.empty(places.shape, np.uint8)
        np.put_along_axis(self.steps, order, (np.arange(len(ids)) * 256 // len(ids)).astype(np.uint8)[None], axis=1)
        self.threshold = collision_threshold()

    def _colliding(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """The vectors in enough of the windows around ``centre``; windows end with whole steps."""
        hits, step = np.zeros(len(self.ids), np.uint8), np.empty(len(self.ids), np.uint8)
        inside = np.empty(len(self.ids), bool)
        for line, steps, c in zip(self.sorted, self.steps, centre):
            begin, end = line.searchsorted((c - radius, c + radius))
            if begin < end:
                first, last = begin * 256 // len(line), (end - 1) * 256 // len(line)
                np.subtract(steps, np.uint8(first), out=step)
                np.less_equal(step, np.uint8(last - first), out=inside)
                np.add(hits, inside.view(np.uint8), out=hits)
        return hits >= self.threshold

    def search(self, queries: np.ndarray, owns: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of the ``k`` best vectors found, but never its own id.

        Smaller ids come first among equals. Candidates of all queries are
        multiplied together, as one matrix.
        """
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries, dtype=np.float64))
        centres = queries / lengths[:, None] @ _directions(queries.shape[1] + 1)[:, :-1].T
        products, known = np.empty((len(queries), len(self.ids)), queries.dtype), np.zeros(len(self.ids), bool)
        radii, active, results = np.full(len(queries), FIRST_RADIUS), range(len(queries)), [None] * len(queries)
        while active:
            # No two points are further apart than 2, where all vectors are compared.
            passed = {q: self._colliding(centres[q], radii[q]) if radii[q] < 2 else np.ones(len(self.ids), bool) for q in active}
            fresh = np.flatnonzero(np.logical_or.reduce([*passed.values()]) & ~known)
            products[:, fresh], known[fresh] = queries @ self.vectors[fresh].T, True
            active = []
            for q, candidates in passed.items():
                found = np.flatnonzero(candidates & (self.ids != owns[q]))
                values, reach, scale = products[q][found], 2.0, lengths[q] * self.longest
                if len(found) > k:
                    kth = np.partition(values, len(found) - k)[len(found) - k]
                    reach = sqrt(max(0.0, 2 - 2 * kth / scale))
                    # Rounding must not decide between equals, so all that come close are computed anew.
                    near = found[values >= kth - 1e-5 * scale]
                elif radii[q] >= 2:
                    near = found
                if reach > radii[q] and radii[q] < 2:
                    radii[q] = min(WIDER * radii[q], max(reach, 1.01 * radii[q]))
                    active.append(q)
                    continue
                exact = (self.vectors[near].astype(np.float64) * queries[q].astype(np.float64)).sum(axis=1)
                best = np.lexsort((self.ids[near], -exact))[:k]
                results[q] = self.ids[near][best], exact[best]
        return results


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact; some neighbours may be missed. Unusable vectors and rows
    without an id take no part on either side, vectors of other lengths than the
    query's are no answers to it, and neither are rows with its own id. Of several
    vectors under one id the least one counts. Equal scores are ordered by id.
    """
    def chosen(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v")).filter(
            F.col("id").isNotNull() & usable(F.col("v")))

    stored, asked = chosen(vectors), chosen(queries).groupBy("id").agg(F.min("v").alias("v"))
    size, square = stored.agg(F.count("*"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))).first()
    longest, shards = sqrt(square or 1.0), max(1, -(-size // SHARD))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    rows = stored.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "v").union(
        asked.select(everywhere, F.lit(1).alias("asks"), "id", "v")).withColumn("size", F.size("v"))

    def answered(batches):
        cell, ids, parts, index = None, [], [], None
        for whole in batches:
            if not whole.num_rows:
                continue
            marks = np.stack([whole.column(c).to_numpy() for c in ("shard", "size", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(marks, axis=0) != 0).any(axis=1)) + 1).tolist(), whole.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                batch, (shard, width, asks) = whole.slice(a, b - a), marks[a]
                if (shard, width) != cell:
                    cell, ids, parts, index = (shard, width), [], [], None
                own, values = batch.column("id").to_numpy(), batch.column("v").flatten().to_numpy().reshape(-1, width)
                if not asks:
                    ids.append(own)
                    parts.append(values)
                    continue
                if index is None and ids:
                    ids, first = np.unique(np.concatenate(ids), return_index=True)
                    index = ProjectionIndex(ids, np.concatenate(parts)[first], longest)
                    parts = []
                if index is None:
                    continue
                found = [x for n in range(0, len(own), TOGETHER)
                         for x in index.search(values[n:n + TOGETHER], own[n:n + TOGETHER], k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(f[0]) for f in found])), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    names=["query_id", "vec_id", "score"])

    # A shard's vectors come before the queries, those under one id in order.
    answers = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "size", "asks", "id", "v").mapInArrow(
        answered, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
