"""Named jobs over a data root of ``<name>.parquet`` tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.llm import (
    importance,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    personal_data,
    quality_classifier,
    quality_rules,
    search,
)
from voxlake.sources.tables import table_path

#: Share of tokens each language should have in a training run.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "es": 0.16, "fr": 0.17}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of good documents with their language as ``domain``, from a bounded number of labelled rows."""
    chosen = labels.filter("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(mixing.SAMPLE)
    return docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("lang").alias("domain"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its tokens."""
    packing_ = packing.pack(_table(spark, root, "documents"))
    pieces = packing_.pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "cell", "number")
    return pieces.join(packing_.places, ["cell", "number"]).drop("cell", "number")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.duplicate_classes(_table(spark, root, "documents"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the strict spans, and all spans."""
    found = personal_data.find(_table(spark, root, "documents").select("doc_id", "text"))
    strict, added = F.col("personal.strict"), F.col("personal.added")
    counts = [personal_data.count_of(strict, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list(strict).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.sort_array(F.concat(strict, added))).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures of length and repetition, and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "symbol_ratio", "stop_word_ratio", "dup_line_ratio")])


def domain_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that languages meet their target shares of tokens."""
    docs = _table(spark, root, "documents")
    labelled = labelled_languages(docs, _table(spark, root, "labels"))
    return mixing.fit_mixture(docs, labelled, LANGUAGE_WEIGHTS)[1]


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labelled ones; ``held_out`` marks the others."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    chosen = _table(spark, root, "labels").filter(~held_out & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id")).limit(quality_classifier.SAMPLE)
    scores = quality_classifier.score(docs, docs.join(F.broadcast(chosen), "doc_id").select("text", "good"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of fifty words or more that documents share, with its place in each."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def similar_by_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches among all documents for the text of every hundredth document."""
    docs = _table(spark, root, "documents")
    return search.search(docs, docs.filter("doc_id % 100 = 0"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in a draw of a quarter of all documents."""
    drawn = importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", *[f"importance.{c}" for c in ("n_features", "weight", "score", "rank")])
