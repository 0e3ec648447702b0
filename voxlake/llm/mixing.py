"""Mix documents to target domain weights, with soft domain membership.

A softmax classifier, trained on a bounded sample of labelled texts, gives every
document a probability for each domain. Each document gets a rate, the expected
number of times it is used. Projected gradient steps fit the rates so that the
expected tokens of every domain, which are rates times tokens times
probabilities, meet their targets.

A step needs one small vector of domain totals. Rates follow from the steps so
far, so tasks work them out anew and nothing but totals moves between steps.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from voxlake.llm.text_arrays import WordTokenizer, small_batches, split_words, tokenizer_path, word_hashes
from voxlake.session import run_folder

#: Labelled texts the classifier learns from at most; those with the smallest hashes are taken.
SAMPLE = 2000
BINS = 2048
#: The fit also ends when no domain that misses its target came 1 % closer to it in so many steps.
PATIENCE = 60
#: The fit ends when every domain total is within this share of its target.
TOLERANCE = 0.002


def _word_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    codes, offsets, vocabulary = split_words(texts)
    return codes, offsets, vocabulary, (word_hashes(vocabulary) % np.uint64(BINS)).astype(np.int64)


def train(labelled: DataFrame, domains: list[str], rounds: int = 300) -> np.ndarray:
    """Softmax weights, ``BINS + 1`` rows (the last is the bias) by domains, from columns ``text`` and ``domain``."""
    rows = labelled.filter(F.col("domain").isin(domains) & F.col("text").isNotNull()).orderBy(
        F.xxhash64("text"), "domain").limit(SAMPLE)

    def counted(batches):
        for batch in small_batches(batches):
            codes, offsets, _, bins = _word_bins(batch.column("text"))
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            table = np.bincount(owner * BINS + bins[codes], minlength=(len(offsets) - 1) * BINS)
            table = table.reshape(-1, BINS).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("domain"), pa.array([r.tobytes() for r in table], pa.binary())], names=["domain", "bins"])

    sample = rows.select("text", "domain").mapInArrow(counted, "domain string, bins binary").toPandas()
    weights = np.zeros((BINS + 1, len(domains)))
    if not len(sample):
        return weights
    x = np.frombuffer(b"".join(sample["bins"]), "<f4").reshape(-1, BINS)
    x = np.hstack([x / np.maximum(x.sum(axis=1, keepdims=True), 1), np.full((len(x), 1), 0.1, np.float32)])
    y = (sample["domain"].to_numpy()[:, None] == np.array(domains)[None, :]).astype(float)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        scores = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        slope = x.T @ (scores / scores.sum(axis=1, keepdims=True) - y) / len(x)
        speed = 0.9 * speed - 60 * (slope + 1e-5 * weights)
        weights += speed
    return weights


def _chances(codes: np.ndarray, offsets: np.ndarray, bins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Domain probabilities of each document; even ones without words."""
    by_word, words = weights[:-1][bins], np.diff(offsets)
    scores = np.empty((len(words), weights.shape[1]))
    for k in range(weights.shape[1]):
        sums = np.concatenate([[0], np.cumsum(by_word[:, k][codes])])
        scores[:, k] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(words, 1) + 0.1 * weights[-1, k]
    scores[words == 0] = 0
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def memberships(docs: DataFrame, weights: np.ndarray, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and the list of domain probabilities, ``domains``, of each document."""
    path = tokenizer_path(folder)

    def scored(batches):
        tokenizer = WordTokenizer(path)
        for batch in small_batches(batches):
            codes, offsets, vocabulary, bins = _word_bins(batch.column("text"))
            sizes = np.concatenate([[0], np.cumsum(tokenizer.counts(vocabulary)[codes])])
            chances = _chances(codes, offsets, bins, weights)
            lists = pa.ListArray.from_arrays(
                np.arange(0, chances.size + 1, chances.shape[1], dtype=np.int32), chances.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(sizes[offsets])), lists], names=["doc_id", "tokens", "domains"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, tokens long, domains array<double>")


class Mixture(NamedTuple):
    """A fitted mix: the classifier, and the steps from which every rate follows."""

    domains: list[str]
    weights: np.ndarray
    steps: list[tuple[np.ndarray, float]]
    least: float
    #: The largest share by which the tokens of a domain still miss their target.
    gap: float


def _rates(chances: np.ndarray, steps: list[tuple[np.ndarray, float]], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rates after ``steps`` (slope by domain, momentum), and the point at which the next slope is taken."""
    rates = np.full(len(chances), max(1.0, least))
    ahead = rates
    for slope, momentum in steps:
        new = np.maximum(least, ahead - chances @ slope)
        ahead, rates = new + momentum * (new - rates), new
    return rates, ahead


def fit(members: DataFrame, wanted: np.ndarray, size: float, least: float) -> tuple[list[tuple[np.ndarray, float]], float]:
    """Accelerated projected-gradient steps for the least-squares fit of domain totals to ``wanted`` tokens.

    Also returns the largest share by which a total still misses its target.
    """
    n = len(wanted)
    steps: list[tuple[np.ndarray, float]] = []
    gaps: list[np.ndarray] = []
    pace = 1.0
    while True:
        def totals(batches, done=tuple(steps)):
            sums = np.zeros(2 * n)
            for batch in batches:
                chances = batch.column("domains").flatten().to_numpy().reshape(-1, n)
                tokens = batch.column("tokens").to_numpy()
                rates, ahead = _rates(chances, list(done), least)
                sums += np.concatenate([(tokens * rates) @ chances, (tokens * ahead) @ chances])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * n)), pa.array(sums)], names=["k", "total"])

        rows = members.mapInArrow(totals, "k long, total double").groupBy("k").agg(F.sum("total").alias("t")).collect()
        found = np.zeros(2 * n)
        for row in rows:
            found[row["k"]] = row["t"]
        gaps.append(np.abs(found[:n] - wanted) / wanted)
        if (gaps[-1] <= TOLERANCE).all():
            break
        if len(gaps) > PATIENCE:
            before, lately = np.min(gaps[:-PATIENCE], axis=0), np.min(gaps[-PATIENCE:], axis=0)
            if not ((before > TOLERANCE) & (lately < 0.99 * before)).any():
                break
        following = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        steps.append(((found[n:] - wanted) / wanted / size, (pace - 1) / following))
        pace = following
    return steps, float(gaps[-1].max())


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0,
                total: float | None = None, folder: str | None = None) -> tuple[Mixture, DataFrame]:
    """The mixture for ``docs``, and a row for each document: ``doc_id``, ``tokens``, ``domains`` and ``rate``.

    ``targets`` gives each domain's positive weight. ``total`` is the number of
    tokens wanted; by default it is the smallest at which no domain has to be
    cut. ``least`` bounds every rate from below. An empty or null text has even
    probabilities and no tokens, so its rate moves no total. Repeated rows have
    the same rate. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    domains = sorted(targets)
    n = len(domains)
    weights = train(labelled, domains)
    out = run_folder(spark, "memberships")
    memberships(docs, weights, folder).write.parquet(out)
    members = spark.read.parquet(out)
    chance = [F.get("domains", F.lit(k)) for k in range(n)]
    sums = members.agg(*[F.sum(F.col("tokens") * c) for c in chance],
                       *[F.sum(F.col("tokens") * a * b) for a in chance for b in chance]).first()
    have = np.array([x or 0 for x in sums[:n]], float)
    steps, gap = [], 1.0
    if have.sum() > 0:
        share = np.array([targets[d] for d in domains]) / sum(targets.values())
        wanted = share * (total or (have / share).max())
        curve = np.array(sums[n:], float).reshape(n, n) / np.sqrt(np.outer(wanted, wanted))
        steps, gap = fit(members.select("tokens", "domains"), wanted, float(np.linalg.eigvalsh(curve)[-1]), least)

    def rated(batches):
        for batch in batches:
            rates, _ = _rates(batch.column("domains").flatten().to_numpy().reshape(-1, n), steps, least)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], names=[*batch.schema.names, "rate"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rates = members.mapInArrow(rated, f"doc_id {kind}, tokens long, domains array<double>, rate double")
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), "domains")
    return Mixture(domains, weights, steps, least, gap), rates.withColumn("domains", named)


def repeat_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document as often as its rate says; the fraction of a rate is the chance of one more copy.

    That chance is drawn from a hash of the document, so a rerun gives the same
    rows, and copies of a document are drawn alike.
    """
    schema = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))

    def rated(batches):
        for batch in small_batches(batches):
            codes, offsets, _, bins = _word_bins(batch.column("text"))
            rates, _ = _rates(_chances(codes, offsets, bins, mixture.weights), mixture.steps, mixture.least)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rates)], names=["row", "rate"])

    rows = schema.mapInArrow(rated, StructType([schema.schema["row"], StructField("rate", DoubleType())]))
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1_000_003)) / 1_000_003
    copies = (F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    return rows.withColumn("copies", copies).filter("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
