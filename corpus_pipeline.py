"""Turns a folder's documents into a training corpus, one operator after another.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents: doc_id, text, lang, source and n_chars. From the
mixture on, a document that should weigh more than its text comes several times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import bpe, labelled, minhash, mixing, pii, toxicity
from martlet.llm.rows import set_aside
from martlet.session import fresh_dir

#: Documents that are toxic with at least this probability go.
TOXIC = 0.7


def _with_columns_of(docs: DataFrame, rows: DataFrame, own: dict[str, str]) -> DataFrame:
    """rows with the columns of docs, of which some had been renamed by own."""
    return rows.select([F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    own = set_aside(docs, "score")
    scores = labelled.score(docs.withColumnsRenamed(own), toxicity.fit(docs, labels), prepare=F.lower)
    return _with_columns_of(docs, scores.where(F.col("score") < TOXIC), own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    own = set_aside(docs, "kept", "group_id")
    return _with_columns_of(docs, minhash.mark_duplicates(docs.withColumnsRenamed(own)).where("kept"), own)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples and repeats documents so that no source, language or kind of text outweighs the others."""
    return mixing.resample(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return docs.withColumn("ids", bpe.encode(spark, F.col("text"), bpe.read_ranks()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to documents, storing the result of each in the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
