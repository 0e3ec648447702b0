"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from voxlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, importance string, row string, weight long"


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % importance.BUCKETS
                        for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = ["Über", "naïve", "x", "route66", "日本", "end", "a" * 63, "b" * 64, "c" * 199, "d" * 200, "é" * 900, "ÀB"]
    return [None, "", " .,\n", "one", *[" ,".join(draw.choices(vocabulary, k=draw.randint(1, 60))) + "." for _ in range(60)]]


def test_features_equal_plain_ones(texts):
    owner, bucket, words = importance.features(pa.array(texts))
    for n, text in enumerate(texts):
        assert (words[n], Counter(bucket[owner == n].tolist())) == (plain_features(text)[0], Counter(plain_features(text)[1]))


def test_draw_equals_plain_one(spark, texts):
    rows = [(n if n % 9 else None, t, "x", "y", 5) for n, t in enumerate(texts)]
    target = texts[10:20]
    got = importance.resample(spark.createDataFrame([*rows, rows[13]], SCHEMA), spark.createDataFrame(
        [(t,) for t in target], "text string"), percent=40, least_words=9)
    assert got.columns == ["doc_id", "text", "row", "weight", "importance"]
    corpus = Counter(b for r in [*rows, rows[13]] for b in plain_features(r[1])[1])
    wanted = Counter(b for t in target for b in plain_features(t)[1])
    size, total = corpus.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    want = []
    for doc_id, text, *_ in [*rows, rows[13]]:
        words, found = plain_features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * total))) for b in found) // max(1, len(found))
        chance = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))
        want.append((doc_id, words, len(found), weight, score))
    long_enough = sorted((w for w in want if w[1] >= 9), key=lambda w: (-w[4], w[0] is None, w[0] or 0))
    drawn = len(long_enough) * 40 // 100
    found = [(r.doc_id, *r.importance) for r in got.select("doc_id", "importance").collect()]
    key = lambda row: str(row)
    assert sorted((r[:5] for r in found), key=key) == sorted(want, key=key)
    best = sorted((r for r in found if r[5] is not None), key=lambda r: r[5])
    assert [r[5] for r in best] == list(range(1, drawn + 1))
    assert [r[:5] for r in best] == long_enough[:drawn]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.resample(empty, empty).count() == 0
    one = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    assert importance.resample(one, empty).select("importance.weight", "importance.rank").collect() == [(0, None)]
