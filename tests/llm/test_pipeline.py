"""Every stage of the corpus pipeline: its decisions, and columns of the caller that it must not touch."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    # All names but the first two are also those of columns that stages add for themselves.
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "½ 12"), (None, None)], "doc_id long, text string")
    added = ["lang_pred", "lang_score", "toxicity", "_text", "_row", "simhash", "n_entities", "_known", "n_chars"]
    return docs.union(odd).select("*", *[F.lit(i).alias(c) for i, c in enumerate(added)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, folder, docs, name, stage):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    own = [c for c in docs.columns[2:] if c != "n_chars"]
    assert kept.select(own).distinct().collect() == docs.select(own).distinct().collect()
    assert 0 < kept.count() <= docs.count()
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_decisions(spark, folder, docs, test_data_dir):
    language, toxicity, copies, private = (stage for _, stage in corpus_pipeline.STAGES[:4])
    assert language(spark, docs, folder).filter("doc_id < 0 or doc_id is null").isEmpty()
    larger = os.path.join(test_data_dir, "sf0.1")
    labelled = spark.read.parquet(f"{larger}/documents.parquet").join(spark.read.parquet(f"{larger}/labels.parquet"), "doc_id")
    shares = {
        label: toxicity(spark, rows, larger).count() / rows.count()
        for label, rows in ((label, labelled.filter(F.col("toxic") == label)) for label in (0, 1))
    }
    assert shares[0] > 0.99 and shares[1] < 0.2
    twice = docs.union(docs)
    assert copies(spark, twice, folder).count() == copies(spark, docs, folder).count()
    mail = docs.limit(1).withColumn("text", F.lit("write to jo@mail.example.net"))
    (replaced,) = private(spark, mail, folder).collect()
    assert "jo@" not in replaced["text"] and replaced["n_chars"] == len(replaced["text"])


def test_all_stages_in_order(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
    assert pieces.select("doc_id").distinct().count() > 100
