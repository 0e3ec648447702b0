"""From raw documents to packed training sequences, as a chain of stages.

Each stage reads the table that the one before it wrote: texts that break a
quality rule go, one document of each group of near duplicates stays, personal
data is masked, documents are repeated until languages have their target shares
of tokens, and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.rows import keep_rows
from voxlake.llm import jobs, mixing, near_duplicates, packing, personal_data, quality_rules
from voxlake.session import run_folder
from voxlake.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break no quality rule."""
    judged = quality_rules.judge(docs)
    return keep_rows(judged, F.col("rules.kept")).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    return near_duplicates.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def meet_language_shares(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of scarce languages more than once."""
    labels = spark.read.parquet(table_path(root, "labels"))
    mixture, _ = mixing.fit_mixture(docs, jobs.labelled_languages(docs, labels), jobs.LANGUAGE_WEIGHTS, least=1.0)
    return mixing.repeat_documents(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return packing.placed_pieces(packing.pack(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("language shares", meet_language_shares),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data root, each result written and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
