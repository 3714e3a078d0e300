"""Training models on a bounded sample of labelled texts, and scoring all texts by them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.words import blocks

#: Training leaves out texts of more bytes, and takes so many bytes of each label at most.
TEXT_BYTES = 1 << 20
SAMPLE_BYTES = 32 << 20


def sample_texts(documents: DataFrame, labels: DataFrame, per_class: int, key: str = "doc_id") -> DataFrame:
    """Up to per_class texts of each label 0 and 1, chosen by a hash of their key, as key, text and label.

    labels: key and label. Only keys are ranked; the chosen ones, a bounded
    number, are broadcast, so that the documents are scanned but not shuffled.
    Texts over TEXT_BYTES are left out, and so are those beyond SAMPLE_BYTES of a label.
    """
    known = labels.where("label in (0, 1)").select(F.col(key).alias("key"), F.col("label").cast("int"))
    ranked = [known.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(ranked[0].union(ranked[1]))
    texts = documents.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long")
    so_far = F.sum(size).over(Window.partitionBy("label").orderBy(F.xxhash64("key"), "key").rowsBetween(Window.unboundedPreceding, 0))
    found = texts.where(size <= TEXT_BYTES).join(chosen, "key").withColumn("so_far", so_far)
    return found.where(F.col("so_far") <= SAMPLE_BYTES).select("key", "text", "label")


def train_in_task(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], object]) -> object:
    """What train makes of the sample's texts and labels. It runs in one executor task, so that only the model reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by("key")
            texts = rows["text"].cast(pa.large_string()).combine_chunks()
            model = train(texts, rows["label"].to_numpy().astype(float))
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    rows = sample.select(F.col("key").cast("string"), "text", "label").repartition(1)
    made = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(made["model"]) if made else train(pa.array([], pa.large_string()), np.empty(0))


def score(documents: DataFrame, model: Callable[[pa.Array], np.ndarray], text: str = "text", prepare: Callable[[Column], Column] | None = None, name: str = "score") -> DataFrame:
    """Adds the model's score of each text, from 0 to 1, as column name. prepare: what to do to the text first, such as F.lower."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model(texts).astype(float) for _, texts in blocks(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return documents.withColumn(name, scores(prepare(F.col(text)) if prepare else F.col(text)))
