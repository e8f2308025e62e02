"""The stages of the corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    clashing = docs.withColumn("node", F.lit("x")).withColumn("n_words", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, clashing, base)
        assert left.columns == clashing.columns
        assert 0 < left.count() <= docs.count()
        assert stage(spark, clashing.limit(0), base).count() == 0
    made = corpus_pipeline.run(spark, base)
    assert 0 < made.count() < docs.count() and made.where("size(ids) <> n_tokens or n_tokens = 0").count() == 0
