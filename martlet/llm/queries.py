"""The operators applied to a folder of corpus tables, one function of (spark, folder) for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import bpe, html, labelled, minhash, mixing, phrases, pii, quality_model, quality_rules, resampling, substrings, toxicity, vectors, warc
from martlet.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind and a digest of the plain matches."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        rank = pii.KINDS.index(kind)
        return F.size(F.filter("base_spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(F.encode(pii.described(F.col("base_spans")), "utf-8"), 256)
    return found.select("doc_id", *[count(k) for k in pii.BASE], digest.alias("base_sha256"), pii.described(F.col("spans")).alias("spans"))


def quality_rules_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the limits and isn't an outlier of its group."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *statistics, "base_failed", "kept", "distance2")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's sampling probability and weight for even shares of source, language and kind of text."""
    return mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and which document of it stays."""
    return minhash.mark_duplicates(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def _held_out() -> Column:
    """A third of the documents, kept from training to measure accuracy."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3 == 1


def _training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col(label).alias("label"))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on two thirds of the labelled documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _training_labels(spark, folder, "toxic"))
    return _scored(labelled.score(documents, model, prepare=F.lower), 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model trained on two thirds of the labelled documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit(documents, _training_labels(spark, folder, "quality"))
    return _scored(labelled.score(documents, model), 0.5)


def token_ids(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Each document as tokens of a byte-level vocabulary and back, with digests of both."""
    ranks = bpe.read_ranks(ranks_path)
    rows = _table(spark, folder, "documents").select("doc_id", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    rows = rows.withColumn("decoded", bpe.decode(spark, F.col("ids"), ranks))
    digest = F.sha2(F.encode(F.array_join("ids", " "), "utf-8"), 256)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, with a digest of the rest."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of each embedding among those of its label."""
    return vectors.link_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")).drop("embedding", "label")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as the record that an archive of all pages gives back."""
    path = fresh_dir(spark, "archive")
    warc.store(_table(spark, folder, "pages"), path, date="1970-01-01T00:00:00Z")
    return warc.records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the benchmark texts, and the tenth of them drawn by it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    weighed = resampling.weigh(documents, _table(spark, folder, "benchmark").select("text")).drop("text")
    drawn = resampling.draw(weighed, percent=10, seed="2024")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def striking_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most strikingly often."""
    return phrases.collocations(_table(spark, folder, "documents").select("text", "lang"))
