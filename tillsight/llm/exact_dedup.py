"""Exact de-duplication of texts, also when one text fills much of the table.

Texts are equal when they are identical after every run of ASCII white space
is read as one space.  Copies are combined in three steps that all compare
the full text beside its digest: within each input task (Spark's map-side
aggregation), per digest and salt, so that a text with very many copies is
spread over tasks, and then over the salts.

Null counts as the empty text.  Rows that share an id count as separate rows of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import whole_text

SALTS = 16


def single_spaced(text: Column) -> Column:
    """The text with each run of space, tab, line feed, VT, FF or CR read as one space."""
    for char in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def duplicate_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """Per row: the id that stays for its text, the group's size, whether it stays, and the digest.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    normal = df.select(F.col(id_column).alias("_id"), single_spaced(whole_text(text_column)).alias("_text"))
    # A second hash and the length keep texts apart should their digests ever collide.
    key = [F.sha2("_text", 256).alias("text_sha256"), F.xxhash64("_text").alias("_hash"),
           F.length("_text").alias("_length")]
    names = ["text_sha256", "_hash", "_length"]
    salted = (normal.select("_id", "_text", *key, F.pmod(F.xxhash64("_id"), F.lit(salts)).alias("_salt"))
              .groupBy(*names, "_text", "_salt").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n")))
    groups = (salted.groupBy(*names, "_text").agg(F.min("_id").alias("keep_id"), F.sum("_n").alias("group_size"))
              .drop("_text"))
    return (normal.select("_id", *key).join(groups, names)
            .select(F.col("_id").alias(id_column), "keep_id", "group_size",
                    (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``df`` that stay: of equal texts the one with the smallest id, and one row where that id repeats."""
    kept = duplicate_groups(df, id_column, text_column).where("kept").select(F.col(id_column).alias("_id"), F.col("text_sha256").alias("_text")).distinct()
    rows = df.select(F.struct("*").alias("_row"), F.col(id_column).alias("_id"),
                     F.sha2(single_spaced(whole_text(text_column)), 256).alias("_text"))
    return rows.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")
