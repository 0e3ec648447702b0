"""Quality scores by Naive Bayes support vectors.

A text is a set of n-grams: runs of three bytes, and how often its runs of three
words repeat, in tenths. Each n-gram that is present counts as much as the log
ratio of its frequency in good and bad texts says, and a linear model with hinge
loss is fitted to these values by dual coordinate descent. The model learns from
a bounded sample of labelled texts and then scores every text as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.llm.text_arrays import shingles, small_batches, split_words, word_hashes

#: Labelled texts the model learns from at most; those with the smallest hashes are taken.
SAMPLE = 4000
BINS = 1 << 15
TENTHS = 11


def _ngram_sets(texts: pa.Array):
    """Yield the sorted n-gram numbers of each text."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].astype(np.uint32)
    ends = ends - ends[0]
    runs = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        runs[:-2] = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    codes, offsets, vocabulary = split_words(texts)
    words, places = shingles(word_hashes(vocabulary)[codes], offsets, 3)
    present = np.zeros(BINS + TENTHS, bool)
    for k in range(len(texts)):
        present[:] = False
        present[runs[ends[k]:max(ends[k], ends[k + 1] - 2)]] = True
        own = words[places[k]:places[k + 1]]
        if len(own):
            present[BINS + int((TENTHS - 1) * (1 - len(np.unique(own)) / len(own)))] = True
        yield np.flatnonzero(present)


def descend(rows: list[np.ndarray], values: np.ndarray, good: np.ndarray, cost: float = 1.0,
            rounds: int = 15) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent over rows of n-grams that count ``values`` each, at unit length."""
    weights, bias = np.zeros(len(values)), 0.0
    sign = np.where(good, 1.0, -1.0)
    size = np.array([max(np.sqrt((values[r] ** 2).sum()), 1e-9) for r in rows])
    # Both classes weigh the same in total, however many texts each has.
    limit = cost * np.where(good, len(good) / max(1, 2 * good.sum()), len(good) / max(1, 2 * (~good).sum()))
    duals, order = np.zeros(len(rows)), np.random.default_rng(3)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            part = values[rows[k]] / size[k]
            slope = sign[k] * (weights[rows[k]] @ part + bias) - 1
            new = min(max(duals[k] - slope / 2, 0.0), limit[k])
            if new != duals[k]:
                step = (new - duals[k]) * sign[k]
                weights[rows[k]] += step * part
                bias += step
                duals[k] = new
    return weights, bias


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Value and weight of each n-gram, and the bias, from columns ``text`` and ``good`` (0 or 1)."""
    def marked(batches):
        for batch in small_batches(batches):
            sets = [s.astype("<u2").tobytes() for s in _ngram_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(sets, pa.binary())], names=["good", "ngrams"])

    sample = labelled.filter("good is not null").select("text", F.col("good").cast("int").alias("good")).orderBy(
        F.xxhash64("text"), "good").limit(SAMPLE).mapInArrow(marked, "good int, ngrams binary").toPandas()
    good = sample["good"].to_numpy() == 1
    rows = [np.frombuffer(b, "<u2").astype(np.int64) for b in sample["ngrams"]]
    counts = np.ones((2, BINS + TENTHS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / np.array([[(~good).sum() + 2], [good.sum() + 2]])
    values = np.log(shares[1] / shares[0])
    weights, bias = descend(rows, values, good)
    return values, weights, bias


def score(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document; 0 to 1, higher for better texts, from 0.5 on good.

    ``labelled`` has ``text`` and ``good``. Empty and null texts have no n-grams
    and get the score of the bias alone; without labelled texts every score is
    0.5. Repeated rows score alike. Only ``doc_id`` and ``text`` are read.
    """
    values, weights, bias = train(labelled)

    def scored(batches):
        for batch in small_batches(batches):
            out = np.empty(batch.num_rows)
            for k, row in enumerate(_ngram_sets(batch.column("text"))):
                own = values[row]
                out[k] = weights[row] @ own / max(np.sqrt(own @ own), 1e-9) + bias
            chance = 1 / (1 + np.exp(-2 * np.clip(out, -20, 20)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
