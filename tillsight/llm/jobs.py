"""The text operators applied to the whole tables of a folder.

Every job takes (spark, folder) and returns one row per document or piece,
with digests instead of the texts themselves, so results stay small and can
be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, exact_dedup, language_model, line_dedup, near_dedup, packing, pii, quality, token_alignment
from tillsight.llm.common import whole_text
from tillsight.sources.tables import read_table

# Documents below this score count as low quality.
MIN_QUALITY = 0.3


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.span_report(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document an earlier document already holds, and the digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.dedup_lines(docs, counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text("text"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, as digests, and what they decode to."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary correspond in each document."""
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, data_dir, "documents"))


def pack(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack whole documents with the byte-level vocabulary of the tokenizer folder."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), with_ids=with_ids)


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def _fold(folds: int) -> Column:
    """A repeatable part of the documents, from 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.add_quality(docs, _quality_model(spark, docs, data_dir))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality model does not reject, with their own columns."""
    scored = quality.add_quality(docs, _quality_model(spark, docs, data_dir), output="_score")
    return scored.where(F.col("_score") >= MIN_QUALITY).select(*docs.columns)


def _quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.FactorisationMachine:
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality.fit_quality(docs.select("doc_id", "text").where(_fold(5) != 0).join(labels, "doc_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under models learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(10) != 0).alias("learn"))
    scores = language_model.score_texts(docs, "learn")
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *scores.columns[1:])
