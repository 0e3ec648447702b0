"""Similarity join of documents on five-word shingles with Bayesian candidate pruning.

Texts with the same words are one content. Contents that share a band of MinHash
values are candidates, and candidates connected to each other form a group.
Within a group, MinHash values of all pairs are compared a step at a time; a
pair is dropped once the posterior probability that its Jaccard similarity
reaches the threshold is below ``DOUBT``. The shingle sets of the remaining pairs
are compared exactly.

Large groups are cut into blocks and each pair of blocks is a unit of work, so
no task holds more than two blocks. A unit returns counts and a spanning forest
of its links, never the links themselves, so the output is linear in documents.

Texts without words, null ones included, resemble nothing. A text of fewer than
five words is one shingle. Repeated rows are copies of each other. Contents are
told apart by a 64-bit hash of their words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from voxlake.llm.components import components
from voxlake.llm.text_arrays import MIX, mixed, shingles, small_batches, split_words, word_hashes
from voxlake.session import run_folder

THRESHOLD = 0.8
#: 24 bands of 5 values: a pair at the threshold shares no band with a probability under 0.0001.
BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
#: MinHash values compared before each look at the posterior.
STEP = 20
DOUBT = 1e-4
#: Contents of a group that are compared with each other in one unit of work.
BLOCK = 800


def _contents(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each document's words in order."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + place * MIX), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


@F.arrow_udf(LongType())
def content_of(texts: pa.Array) -> pa.Array:
    """The content each text is an instance of; null without words."""
    codes, offsets, vocabulary = split_words(texts)
    return pa.array(_contents(word_hashes(vocabulary)[codes], offsets), mask=np.diff(offsets) == 0)


def _signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each document, which must all have shingles."""
    factors = np.random.default_rng(7).integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, HASHES), "<u4")
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(low * factor + high, offsets[:-1])
    return out


def sketch(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``content`` of each document, and its ``signature`` or ``text``; both null without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches):
        for batch in small_batches(batches, max_bytes=4 << 20):
            codes, offsets, vocabulary = split_words(batch.column("text"))
            hashes = word_hashes(vocabulary)[codes]
            full = np.diff(offsets) > 0
            content = pa.array(_contents(hashes, offsets), mask=~full)
            if with_text:
                extra = batch.column("text")
            else:
                values, places = shingles(hashes, offsets)
                rows = _signatures(values, np.append(places[:-1][full], places[-1])) if full.any() else []
                filled = iter(rows)
                extra = pa.array([next(filled).tobytes() if f else None for f in full], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), content, extra], names=["doc_id", "content", "extra"])

    name, of = ("text", "string") if with_text else ("signature", "binary")
    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {kind}, content long, extra {of}").withColumnRenamed("extra", name)


@lru_cache
def least_matches(threshold: float, doubt: float = DOUBT) -> list[int]:
    """After each step, the fewest equal values that leave the threshold within reach (uniform prior)."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= doubt * weight.sum():
                break
        out.append(m)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of signatures may still reach the threshold after all steps, as a matrix."""
    steps = least_matches(threshold)
    equal = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        equal += left[:, k, None] == right[None, :, k]
    i, j = np.nonzero(equal >= steps[0])
    matches = equal[i, j].astype(np.int64)
    for s, least in enumerate(steps[1:], 1):
        part = slice(s * STEP, (s + 1) * STEP)
        for a in range(0, len(i), 500_000):
            cut = slice(a, a + 500_000)
            matches[cut] += (left[i[cut], part] == right[j[cut], part]).sum(axis=1)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    likely = np.zeros(equal.shape, bool)
    likely[i, j] = True
    return likely


def similar_pairs(sets: list[np.ndarray], other: list[np.ndarray], likely: np.ndarray, threshold: float) -> np.ndarray:
    """Exactly which of the likely pairs have a Jaccard similarity of at least ``threshold``."""
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    similar = np.zeros(likely.shape, bool)
    if not len(rows):
        return similar
    a, b = [sets[k] for k in rows], [other[k] for k in columns]
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    shared = np.zeros((len(a), len(b)), np.float32)

    def marked(group: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        out = np.zeros((len(group), len(part)), np.float32)
        for k, values in enumerate(group):
            at = np.searchsorted(part, values)
            at[at == len(part)] = 0
            out[k, at[part[at] == values]] = 1
        return out

    for k in range(0, len(common), 1 << 14):
        part = common[k:k + (1 << 14)]
        shared += marked(a, part) @ marked(b, part).T
    size = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :]
    similar[np.ix_(rows, columns)] = shared >= threshold * (size - shared) - 1e-6
    return similar & likely


def _labels(similar: np.ndarray) -> np.ndarray:
    """The smallest member that each row of a symmetric link matrix is connected to."""
    labels = np.arange(len(similar))
    while True:
        new = np.minimum(labels, np.where(similar, labels[None, :], len(labels)).min(axis=1))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Link counts and forest edges of the groups, or the pair of blocks, in ``table``."""
    content, copies = table["content"].to_numpy(), table["copies"].to_numpy()
    group, block = table["grp"].to_numpy(), table["block"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(-1, HASHES)
    codes, offsets, vocabulary = split_words(table["text"].combine_chunks())
    values, places = shingles(word_hashes(vocabulary)[codes], offsets)
    sets = [np.unique(values[a:b]) for a, b in zip(places, places[1:])]
    links, other = np.zeros(len(content), np.int64), content.copy()
    order = np.argsort(group, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        first = block[members].min()
        left = members[block[members] == first]
        right = members[block[members] != first]
        across = len(right) > 0
        if not across:
            # One block with itself; a unit of two blocks leaves these pairs to the blocks' own units.
            if table["own"][int(members[0])].as_py():
                right = left
            else:
                continue
        found = similar_pairs([sets[k] for k in left], [sets[k] for k in right],
                              likely_pairs(signature[left], signature[right], threshold), threshold)
        if not across:
            np.fill_diagonal(found, False)
        links[left] += found @ copies[right]
        if across:
            links[right] += found.T @ copies[left]
            n = len(left) + len(right)
            whole = np.zeros((n, n), bool)
            whole[:len(left), len(left):] = found
            whole[len(left):, :len(left)] = found.T
            found, left = whole, np.concatenate([left, right])
        other[left] = content[left[_labels(found)]]
    return pa.table({"a": content, "b": other, "links": links})


def duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    ``links`` counts the other documents whose similarity is at least
    ``threshold``, copies included. Linked documents are in one class, named for
    its smallest ``doc_id`` (null where no member has one). Only the columns
    ``doc_id`` and ``text`` are read.
    """
    return classified(docs, threshold).select("doc_id", "class_id", "links")


def classified(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``duplicate_classes`` with two more columns, which also tell rows of the same ``doc_id`` apart.

    ``content`` is what ``content_of`` gives for the text, and ``label`` a number
    for the class; both are null for texts without words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = kept(sketch(docs), "sketches")
    bands = sketches.filter("content is not null").select("content", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS))))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("content").alias("b"), F.max("content").alias("most")).filter("b != most")
    near = bands.join(shared, "band").filter("content != b").select(F.col("content").alias("a"), "b")
    groups = kept(components(near), "groups")
    sizes = groups.groupBy("label").agg(F.count("*").alias("members"))
    members = groups.join(sizes, "label").select(
        F.col("node").alias("content"), F.col("label").alias("grp"), F.ceil(F.col("members") / BLOCK).alias("blocks"))
    # One document stands for all copies; repeated ids can leave several rows of it.
    contents = sketches.filter("content is not null").groupBy("content").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("keeper"))
    chosen = members.join(contents, "content")
    texts = sketch(docs, with_text=True).withColumnRenamed("doc_id", "keeper")
    signatures = sketches.select("content", F.col("doc_id").alias("keeper"), "signature")
    same = lambda right: (F.col("c.content") == right["content"]) & F.col("c.keeper").eqNullSafe(right["keeper"])
    with_text = chosen.alias("c").join(texts, same(texts)).select("c.*", "text").dropDuplicates(["content"])
    full = with_text.alias("c").join(signatures, same(signatures)).select(
        "c.*", "signature").dropDuplicates(["content"])
    block = F.pmod(F.xxhash64("content"), F.col("blocks"))
    units = full.withColumn("block", block).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    bundles = max(1, groups.count() // BLOCK)
    units = units.withColumn("own", F.col("block") == F.col("with")).withColumn("unit", F.when(
        F.col("blocks") == 1, F.concat_ws("/", F.lit("small"), F.pmod(F.xxhash64("grp"), F.lit(bundles)))).otherwise(
        F.concat_ws("/", "grp", F.least("block", "with"), F.greatest("block", "with"))))
    compared = kept(units.groupBy("unit").applyInArrow(
        lambda table: _compare(table, threshold), "a long, b long, links long"), "compared")
    classes = components(compared.select("a", "b"))
    linked = compared.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links"))
    named = contents.join(classes.withColumnRenamed("node", "content"), "content", "left").join(
        linked, "content", "left").select(
        "content", "keeper", F.coalesce("label", "content").alias("label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    names = named.groupBy("label").agg(F.min("keeper").alias("class_id"))
    result = named.join(names, "label").select("content", "label", "class_id", "links")
    return sketches.select("doc_id", "content").join(result, "content", "left").select(
        "doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "content", "label")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with all its columns.

    Rows that share this id and text are one document, of which one row stays.
    Different texts under one id are documents of their own. A class without any
    id is kept whole, as nothing tells its rows apart.
    """
    classes = classified(docs, threshold)
    repeated = classes.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    first = classes.filter("doc_id = class_id").select("doc_id").distinct()
    single = docs.join(first, "doc_id", "left_semi").join(repeated, "doc_id", "left_anti")
    # An id that is missing or repeated does not name a row, so its text has to.
    unclear = docs.join(repeated, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null")).select(
        "doc_id", content_of("text").alias("content"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    chosen = classes.filter("doc_id = class_id and label is not null").groupBy("label").agg(
        F.min(F.struct("doc_id", "content")).alias("first")).select("first.*").union(
        classes.filter("class_id is null or label is null").select("doc_id", "content")).distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("d.content").eqNullSafe(F.col("c.content"))
    whole = unclear.alias("d").join(chosen.alias("c"), same, "left_semi")
    return single.unionByName(whole.filter("doc_id is null").unionByName(
        whole.filter("doc_id is not null").dropDuplicates(["doc_id", "content"])).select("row.*"))
