"""Named jobs over a folder of corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ordertide.llm import (chat, contamination, language, licenses, likelihood, near_duplicates, pseudonyms, quality,
                           repetition, sequences, tokens, warc)
from ordertide.session import checkpoint_root


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """One of ``parts`` parts of the documents, picked by a checksum of the id, stays out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with personal data and credentials replaced by linked pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, base, "documents"), pseudonyms.session_key(spark))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = _table(spark, base, "documents")
    found = language.identify_language(docs, docs.where(~_held_out(4)))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    found = quality.judge_quality(_table(spark, base, "documents"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*counts, "class_distance", "word_distance")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text that they decode to."""
    found = tokens.encode(_table(spark, base, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = contamination.find_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    hit = contamination.words_in("passages")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.find_licenses(_table(spark, base, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Size and digests of every conversation, read back from its training windows."""
    return chat.conversation_digests(chat.chat_windows(turns))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under two models learnt from six sevenths of them."""
    return likelihood.score_texts(_table(spark, base, "documents"), _held_out(7))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every web page as found in the archives written from the table."""
    return warc.archive_pages(_table(spark, base, "pages"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place, size and checksum of every document's token sequence, read back from the record files and their index."""
    folder = f"{checkpoint_root(spark)}/sequences-{uuid.uuid4().hex}"
    sequences.write_sequences(_table(spark, base, "documents"), folder)
    sequences.write_index(spark, folder)
    found = sequences.read_sequences(spark, folder).select("file", "offset", F.crc32("ids").alias("ids_crc32"))
    return found.join(sequences.read_index(spark, folder), ["file", "offset"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of repeated stretches in every text, the longest of them, and digests of all and of the collapsed text."""
    found = repetition.collapse_repetition(docs)
    longest = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.length >= run.length, best).otherwise(run))
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
