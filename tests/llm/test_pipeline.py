"""The corpus pipeline from documents to sequences, stage by stage and as a whole."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import quality
from millrace.session import materialise
from millrace.sources.inputs import load
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    """The smallest documents with odd rows and a column that a stage might use itself."""
    path = f"{scratch_dir}/corpus"
    docs = load(spark, data_dir("sf0.001"), "documents")
    odd = spark.createDataFrame([(None, None), (90_001, ""), (90_002, None), (90_003, "word " * 30_000)], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).unionByName(docs.limit(3)).withColumn("score", F.lit("x")).write.parquet(
        f"{path}/documents.parquet")
    load(spark, data_dir("sf0.001"), "labels").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_hand_on_whole_rows(spark, folder):
    rows = documents = load(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, materialise(stage(spark, rows, folder), name)
        assert rows.columns == documents.columns
        assert rows.exceptAll(documents).join(documents, "doc_id", "left_anti").count() == 0
        if name != "source_mix":  # which repeats rows
            assert 0 < rows.count() <= before.count()
            assert rows.exceptAll(before).count() == 0


def test_whole_run_packs_kept_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).toPandas()
    good = load(spark, folder, "labels").where("quality = 1").join(load(spark, folder, "documents"), "doc_id").select("doc_id").distinct()
    good = {r["doc_id"] for r in good.collect()}
    assert len(good & set(rows.doc_id)) > 0.5 * len(good)
    assert rows.sequence_id.is_unique and (rows.length & (rows.length - 1) == 0).all()
    assert not {90_001, 90_002, 90_003} & set(rows.doc_id)


def test_empty_tables_pass_through(spark, folder):
    rows = load(spark, folder, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        rows = materialise(stage(spark, rows, folder), name)
        assert rows.count() == 0


def test_low_quality_is_dropped(spark):
    random = np.random.default_rng(2)
    # Invented texts: good ones are prose-like, bad ones strings of symbols.
    texts = [" ".join(random.choice(["stone", "river", "lamp", "over"] if k % 2 else ["$$", "#x#", "||", "%%"], 40)) for k in range(400)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(500, None, "x"), (0, texts[0], "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    kept = [r for r in quality.drop_low_quality(docs, model).collect() if r["text"]]
    assert sorted(r["doc_id"] for r in kept) == list(range(1, 400, 2))
    found = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs.where("doc_id >= 300"), model).collect()}
    assert all((found[k] >= 0.5) == bool(k % 2) for k in range(300, 400))
