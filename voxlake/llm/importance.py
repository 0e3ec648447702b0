"""Drawing the documents of a corpus that look most like a target corpus, with repeatable noise.

Features are single words and pairs of neighbouring words, hashed into buckets.
A bucket's gain is the logarithm of how much more often the target uses it than
the corpus; a document weighs the mean gain of its features. Gumbel noise that
depends on the document's id alone turns the highest scores into a random draw
without replacement in proportion to the weights.

Each task puts the distinct words of a batch into an Aho-Corasick automaton, with
a delimiter on both sides. Scanning the texts emits every word's checksum and
length; those of two neighbours give the checksum of the pair, so that no pair is
ever built as text. Words hold ASCII digits, letters and all characters beyond
ASCII; A to Z count as lower case.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.llm.text_arrays import small_batches
from voxlake.session import run_folder

BUCKETS = 10_000
#: Bytes as words see them: capitals in lower case, delimiters as spaces, all others as they are.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Longer words stay out of the automaton, whose size would follow theirs; a short stand-in takes their place.
LONG_WORD = re.compile(rb"[^ ]{200,}")
POLYNOMIAL = np.uint32(0xEDB88320)
SPACE = np.uint32(zlib.crc32(b" "))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of polynomials over two elements, modulo the checksum's; the highest bit is the constant term."""
    a, b = np.broadcast_arrays(a.astype(np.uint32), b.astype(np.uint32))
    total = np.zeros(a.shape, np.uint32)
    for bit in range(31, -1, -1):
        total ^= np.where(a >> np.uint32(bit) & np.uint32(1), b, np.uint32(0))
        b = (b >> np.uint32(1)) ^ np.where(b & np.uint32(1), POLYNOMIAL, np.uint32(0))
    return total


def _power(sizes: np.ndarray) -> np.ndarray:
    """What a checksum is multiplied with when ``sizes`` more bytes follow."""
    left, factor = sizes.astype(np.int64), np.array(0x00800000, np.uint32)
    total = np.full(left.shape, 0x80000000, np.uint32)
    while left.any():
        total = np.where(left & 1, _product(total, factor), total)
        left, factor = left >> 1, _product(factor, factor)
    return total


#: Checksums moved by up to 63 bytes: one entry for each size, byte of the checksum and value of that byte.
MOVED = _product(np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None],
                 _power(np.arange(64))[:, None, None])


def _moved(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The part of a checksum that stems from bytes with ``sizes`` more bytes after them."""
    near = np.minimum(sizes, len(MOVED) - 1)
    out = MOVED[near, 0, sums & 255]
    for byte in (1, 2, 3):
        out ^= MOVED[near, byte, sums >> np.uint32(8 * byte) & 255]
    far = np.flatnonzero(sizes >= len(MOVED))
    out[far] = _product(sums[far], _power(sizes[far]))
    return out


def scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text number, checksum and length in bytes, in order."""
    data = b"".join(b" \n " + text.encode().translate(FOLDED) for text in texts.fill_null("").to_pylist())
    long_words: dict[bytes, bytes] = {}
    data = LONG_WORD.sub(lambda m: long_words.setdefault(m.group(), b"\r%d" % len(long_words)), data + b" ")
    stands_for = {short: word for word, short in long_words.items()}
    automaton = ahocorasick.Automaton()
    automaton.add_word(" \n ", 0)
    for word in set(data.split(b" ")) - {b"", b"\n"}:
        whole = stands_for.get(word, word)
        automaton.add_word(f" {word.decode('latin-1')} ", len(whole) << 32 | zlib.crc32(whole))
    automaton.make_automaton()
    found = np.fromiter((payload for _, payload in automaton.iter(data.decode("latin-1"))), np.uint64)
    sizes = (found >> np.uint64(32)).astype(np.int64)
    words = sizes > 0
    return (np.cumsum(~words) - 1)[words], found[words].astype(np.uint32), sizes[words]


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every feature, and the number of words of every text."""
    owner, sums, sizes = scan(texts)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    before = _moved(sums[paired], np.ones(len(paired), np.int64)) ^ SPACE
    pairs = _moved(before, sizes[paired + 1]) ^ sums[paired + 1]
    return (np.concatenate([owner, owner[paired]]), np.concatenate([sums, pairs]).astype(np.int64) % buckets,
            np.bincount(owner, minlength=len(texts)))


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, max_bytes=4 << 20):
            total += np.bincount(features(batch.column("text"), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(counted, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()  # a row for each bucket at most
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of target and corpus frequency of each bucket, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(corpus)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every document, with ``n_words``, ``n_features`` and ``weight``.

    These three are fields of a struct ``importance``, which replaces a column of
    that name. A null text has no words; a text without words weighs 0.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    keep = [c for c in (docs.columns if keep is None else keep) if c != "importance"]

    def weighed(batches):
        for batch in small_batches(batches, max_bytes=4 << 20):
            owner, bucket, words = features(batch.column("text"))
            n = np.bincount(owner, minlength=len(words))
            total = np.bincount(owner, gains[bucket], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, (words, n, total // np.maximum(n, 1)))],
                names=["row", "n_words", "n_features", "weight"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").alias("text"))
    out = rows.mapInArrow(weighed, f"row {rows.schema['row'].dataType.simpleString()}, "
                                   "n_words long, n_features long, weight long")
    return out.select(*[F.col("row")[c].alias(c) for c in keep],
                      F.struct("n_words", "n_features", "weight").alias("importance"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             keep: Sequence[str] | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All documents as ``weigh`` returns them, with ``score`` and the draw's ``rank`` in ``importance``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn: those with the highest scores, equal ones by their id. Rank 1 is
    the highest; the rank of others is null. A missing id counts as empty text in
    the noise and comes last among equals. Rows that repeat an id share its noise.

    Scores are whole numbers between about -40,000 and 60,000 whatever the
    corpus, so documents are counted by score first and then ranked within one.
    """
    if keep is not None and doc_id not in keep:
        raise ValueError(f"keep has to name the column {doc_id}")
    spark, own = docs.sparkSession, F.col(f"`{doc_id}`")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(own.cast("string"), F.lit(""))).cast(
        "binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / F.lit(4294967296.0))))
    folder = run_folder(spark, "importance")
    weigh(docs, target, keep, text).withColumn("importance", F.col("importance").withField(
        "score", F.col("importance.weight") + noise)).write.parquet(folder)
    scored = spark.read.parquet(folder)
    score, enough = F.col("importance.score"), F.col("importance.n_words") >= least_words
    sizes = scored.filter(enough).groupBy(score.alias("_score")).agg(F.count("*").alias("_n"))
    wanted = percent * (sizes.agg(F.sum("_n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    least = starts.filter(F.col("_before") < wanted).agg(F.min("_score")).first()[0]
    hopeful = F.coalesce(enough & (score >= F.lit(least)), F.lit(False))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_score").orderBy(own.asc_nulls_last()))
    ranked = scored.filter(hopeful).withColumn("_score", score).join(F.broadcast(starts), "_score").withColumn(
        "_place", place).withColumn("importance", F.col("importance").withField(
            "rank", F.when(F.col("_place") <= wanted, F.col("_place"))))
    others = scored.filter(~hopeful).withColumn(
        "importance", F.col("importance").withField("rank", F.lit(None).cast("long")))
    return ranked.select(*scored.columns).unionByName(others)
