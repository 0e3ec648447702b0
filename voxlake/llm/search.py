"""Exact BM25 top-k search over sharded inverted indexes with block-max pruning.

Term statistics come from the whole corpus, so scores of different shards can be
merged. Each shard holds an inverted index whose postings are grouped in blocks
of neighbouring documents with the highest score a term reaches there.

A query adds up the postings of its most telling terms first. The pivot is the term
from which on all further ones together can't lift a document into the k best that
has none of the terms before it. The postings behind the pivot are only read in
blocks where a document found so far could still get there, going by the blocks'
highest scores.

The queries are stored once in shared storage and read from there for every shard, so
what is stored and shuffled grows with the corpus only. A task searches several shards,
and what a query found in one of them is what documents of the next have to beat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import dataset, parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.llm.text_arrays import small_batches, split_words, word_hashes
from voxlake.session import run_folder
from voxlake.sources.files import open_root

K1, B = 1.2, 0.75
#: Documents and words a shard holds on average, at most, and documents in a block.
SHARD, SHARD_WORDS = 12_000, 8_000_000
BLOCK = 64
#: Tasks for each core; each searches an equal share of the shards, one after the other.
TASKS = 3
#: Postings read before the pivot is first sought, and how many times more before it is sought again.
FIRST_POSTINGS, MORE_POSTINGS = 4000, 3
#: Scores are added up as whole numbers of this fraction, so that their order doesn't change the sum.
UNIT = 2.0 ** -32


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that start at ``begins``, one after the other."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begins - total + sizes, sizes)


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and count of each distinct word of each text, and the texts' lengths."""
    codes, offsets, vocabulary = split_words(texts)
    terms = word_hashes(vocabulary).view(np.int64)
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    pairs, counts = np.unique(owner * max(1, len(terms)) + codes, return_counts=True)
    return pairs // max(1, len(terms)), terms[pairs % max(1, len(terms))], counts, lengths


def _scored(texts: pa.Array, first: int, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number from ``first`` on, term and score before weighting of each distinct word of each text."""
    owner, terms, counts, lengths = _postings(texts)
    norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
    return (owner + first).astype(np.int32), terms, (counts * (K1 + 1) / (counts + norm[owner])).astype(np.float32)


class BlockIndex:
    """The inverted index of one shard."""

    def __init__(self, ids: list, parts: list[tuple[np.ndarray, ...]]):
        """``parts`` hold owners in rising order, terms and scores; the list is emptied to free memory."""
        self.ids = np.array(ids, np.int64)
        columns = [list(x) for x in zip(*parts)]
        parts.clear()
        value, terms, owner = columns.pop(), np.concatenate(columns.pop()), columns.pop()
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        new_term = np.append(True, terms[1:] != terms[:-1])[:len(terms)]
        self.terms = terms[new_term]
        del terms
        self.owner = np.concatenate(owner)[order]
        del owner
        self.value = np.concatenate(value)[order]
        del value, order
        block = self.owner // BLOCK
        begin = np.flatnonzero(new_term | (np.diff(block, prepend=-1) != 0))
        self.block = block[begin]
        self.best = np.maximum.reduceat(self.value, begin) if len(begin) else self.value
        self.part = np.append(np.searchsorted(begin, np.flatnonzero(new_term)), len(begin))
        self.begin = np.append(begin, len(self.owner)).astype(np.int32)
        self.first = self.begin[self.part]
        self.peak = np.maximum.reduceat(self.best, self.part[:-1]) if len(begin) else self.best

    def _least(self, scores: np.ndarray, k: int) -> float:
        """What a document has to reach: the k-th best score so far, or the next one as the query's own text may be among them."""
        return np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1] if len(scores) > k else 0.0

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, own: int | None, floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, smaller ids first among equals; never ``own``.

        Scores are in ``UNIT``. Documents that score less than ``floor`` may be left out.
        """
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[at] == terms
        at, weights = at[hit], weights[hit] / UNIT
        order = np.argsort(-weights * self.peak[at], kind="stable")
        at, weights = at[order], weights[order]
        behind = np.append(np.cumsum((weights * self.peak[at])[::-1])[::-1], 0)  # the bounds of each term and all after it
        begins, ends = self.first[at], self.first[at + 1]
        read, spans = np.cumsum(ends - begins), list(zip(begins.tolist(), ends.tolist()))
        scores, pivot, goal, least = np.zeros(len(self.ids)), 0, FIRST_POSTINGS, floor
        while pivot < len(at) and behind[pivot] + len(at) >= least:
            needed = int(np.searchsorted(-behind[:-1], len(at) - least, side="right"))
            upto = min(needed, max(pivot + 1, int(np.searchsorted(read, goal, side="right"))))
            owner, value = (np.concatenate([x[a:b] for a, b in spans[pivot:upto]]) for x in (self.owner, self.value))
            value = np.repeat(weights[pivot:upto], ends[pivot:upto] - begins[pivot:upto]) * value
            scores += np.bincount(owner, np.rint(value, out=value), minlength=len(scores))
            least, pivot, goal = max(floor, self._least(scores, k)), upto, read[upto - 1] * MORE_POSTINGS
        sizes = self.part[at[pivot:] + 1] - self.part[at[pivot:]]
        parts, weight = _ranges(self.part[at[pivot:]], sizes), np.repeat(weights[pivot:], sizes)
        bound = np.bincount(self.block[parts], weight * self.best[parts] + 1, minlength=-(-len(scores) // BLOCK))
        found = np.flatnonzero((scores > 0) & (scores + np.repeat(bound, BLOCK)[:len(scores)] >= least))
        if len(parts) and len(found):
            near = np.zeros(len(bound), bool)
            near[found // BLOCK] = True
            now = near[self.block[parts]]
            begins = self.begin[parts[now]]
            sizes = self.begin[parts[now] + 1] - begins
            postings = _ranges(begins, sizes)
            scores += np.bincount(self.owner[postings], np.rint(
                np.repeat(weight[now], sizes) * self.value[postings]), minlength=len(scores))
        if own is not None:
            found = found[self.ids[found] != own]
        best = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[best], scores[best]


def _stored_queries(folder: str):
    """Id, terms and weights of every stored query, always in the same order.

    Reads a little at a time and nothing ahead, as every task does this beside its index.
    """
    system, path = open_root(folder)
    for file in sorted(dataset.dataset(path, format="parquet", filesystem=system).files):
        with parquet.ParquetFile(file, filesystem=system, pre_buffer=False, buffer_size=1 << 20) as stored:
            for batch in stored.iter_batches(batch_size=512, use_threads=False):
                ends = batch.column("terms").offsets.to_numpy()
                terms, weights = (batch.column(c).values.to_numpy() for c in ("terms", "weights"))
                for query, a, b in zip(batch.column("query_id").to_pylist(), ends, ends[1:]):
                    yield query, terms[a:b], weights[a:b]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query text: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Both tables have ``doc_id`` (long) and ``text``; a document is no answer to
    the query with its own id. Rows without an id are left out. Terms are words
    as written; one that occurs several times in a query counts as often. Queries
    without known terms have no rows. Equal scores are ordered by id. Of several
    texts under one id the least one asks and answers.
    """
    docs, queries = (x.filter("doc_id is not null").select("doc_id", "text") for x in (docs, queries))
    queries = queries.groupBy("doc_id").agg(F.min("text").alias("text"))
    size = docs.count()

    def frequencies(batches):
        for batch in small_batches(batches, max_bytes=32 << 20):
            parts, total = [], 0
            for piece in small_batches([batch]):  # word by word only a part at a time, to need less memory
                _, terms, _, lengths = _postings(piece.column("text"))
                parts.append(np.unique(terms, return_counts=True))
                total += lengths.sum()
            terms, counts = (np.concatenate(x) for x in zip(*parts))
            found, at = np.unique(terms, return_inverse=True)
            words = np.zeros(len(found), np.int64)
            words[:1] = total
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(at, counts, len(found)).astype(np.int64)), pa.array(words)],
                names=["term", "n", "words"])

    def query_terms(batches):
        for batch in small_batches(batches):
            owner, terms, counts, _ = _postings(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(terms), pa.array(counts)],
                names=["query_id", "term", "times"])

    known = docs.mapInArrow(frequencies, "term long, n long, words long")
    n_words = known.agg(F.sum("words")).first()[0] or 0
    mean_length = n_words / max(size, 1)
    asked = queries.mapInArrow(query_terms, "query_id long, term long, times long")
    rarity = known.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.col("times") * F.log(1 + (size - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = asked.join(rarity, "term").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    shards = max(1, -(-size // SHARD), -(-n_words // SHARD_WORDS))
    folder = run_folder(docs.sparkSession, "search")
    weighed.select("query_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")).write.parquet(folder)
    n_queries = docs.sparkSession.read.parquet(folder).count()
    tasks = min(shards, TASKS * docs.sparkSession.sparkContext.defaultParallelism)

    def answered(batches):
        shard, parts, ids, last = None, [], [], None
        best_ids, best_scores = np.zeros((n_queries, k), np.int64), np.zeros((n_queries, k))

        def ask():
            index = BlockIndex(ids, parts) if parts else None
            if index is None or not len(index.terms):
                return
            for at, (query, terms, weights) in enumerate(_stored_queries(folder)):
                found, scores = index.top(terms, weights, k, query, best_scores[at, -1])
                if len(found):
                    found, scores = np.append(best_ids[at], found), np.append(best_scores[at], scores)
                    order = np.lexsort((found, -scores))[:k]
                    best_ids[at], best_scores[at] = found[order], scores[order]

        for whole in small_batches(batches):
            shards_here = whole.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards_here)) + 1).tolist(), whole.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                batch = whole.slice(a, b - a)
                if shards_here[a] != shard:
                    ask()
                    shard, parts, ids, last = shards_here[a], [], [], None
                named = batch.column("doc_id").to_numpy()
                new = np.diff(named, prepend=named[0]) != 0
                new[0], last = named[0] != last, named[-1]
                for piece in small_batches([batch.filter(pa.array(new))]):
                    parts.append(_scored(piece.column("text"), len(ids), mean_length))
                    ids.extend(piece.column("doc_id").to_pylist())
        ask()
        queries_here = np.fromiter((query for query, _, _ in _stored_queries(folder)), np.int64, n_queries)
        row, place = np.nonzero(best_scores)
        for a in range(0, len(row), 50_000):
            r, p = row[a:a + 50_000], place[a:a + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries_here[r]), pa.array(best_ids[r, p]), pa.array(best_scores[r, p] * UNIT)],
                names=["query_id", "doc_id", "score"])

    stored = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id", "text")
    answers = stored.repartitionById(tasks, (F.col("shard") % tasks).cast("int")).sortWithinPartitions(
        "shard", "doc_id", "text").mapInArrow(answered, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")
