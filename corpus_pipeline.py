"""Prepare a document table for training, stage by stage.

``run`` reads ``documents`` and ``benchmark`` from a folder.  Each stage writes
its result to the shared checkpoint folder as Parquet, and the next one reads
it there, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ordertide.llm import contamination, near_duplicates, pseudonyms, quality, tokens
from ordertide.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judge = quality.quality_judge(quality.language_references(docs))
    return docs.withColumn("_judged", judge("text", "lang")).where("_judged.kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once."""
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Documents without an id are told apart by their texts.
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    left = docs.join(gone, "doc_id", "left_anti").withColumn("_place", F.row_number().over(same))
    return left.where("_place = 1").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that mostly consist of them."""
    cleaned = contamination.remove_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put linked pseudonyms in place of personal data and credentials."""
    made = docs.withColumn("_made", pseudonyms.pseudonymiser(pseudonyms.session_key(spark))("text"))
    made = made.withColumn("text", F.col("_made.text")).withColumn("n_chars", F.length("text").cast("long"))
    return made.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each text's token ids, their number and the text that they decode to."""
    spec = tokens.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made = docs.withColumn("_made", tokens.encoder(spec)("text"))
    return made.select(*docs.columns, "_made.ids", F.size("_made.ids").alias("n_tokens"), "_made.decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
