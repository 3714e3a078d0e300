"""The corpus pipeline from documents to token ids, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "ne", "lu", "sk"]) for _ in range(draw.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """120 documents of made-up words, a third of them toxic by an invented insult, with copies, odd rows and clashing columns."""
    draw = random.Random(5)
    texts = [sentence(draw, 60) + (" you grobnix filth grobnix" if i % 3 == 0 else "") for i in range(120)]
    texts += [texts[1], texts[1] + " end", None, "", "mail someone@example.org now " + texts[2][:200]]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), 0.5, "mine") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_the_callers_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mild = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert mild.columns == docs.columns
    rows = mild.collect()
    ids = {r.doc_id for r in rows}
    assert len([i for i in ids if i < 120 and i % 3 == 0]) <= 2 and len([i for i in ids if i % 3 or i >= 120]) >= 82
    assert {r.score for r in rows} == {0.5}

    alone = corpus_pipeline.drop_near_duplicates(spark, mild, corpus)
    assert alone.columns == docs.columns
    rows = alone.collect()
    assert {1, 120, 121} & {r.doc_id for r in rows} == {1} and {r.kept for r in rows} == {"mine"}

    clean = corpus_pipeline.redact_personal_data(spark, alone, corpus)
    assert clean.where(F.col("text").contains("example.org")).isEmpty()
    assert corpus_pipeline.mix_sources(spark, clean, corpus).columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_the_whole_pipeline_ends_in_token_ids(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus)
    assert tokens.where("text <> '' and size(ids) = 0").isEmpty()
    assert tokens.select("doc_id").distinct().count() > 60
