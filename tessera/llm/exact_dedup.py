"""Exact duplicates: texts that are the same once blank characters are removed.

Groups form in three steps, each an aggregation by digest and full content: within an input
partition (Spark's map-side combine), then per digest and salt, then over the salts. A text with
copies in every partition therefore never meets in one task before it has shrunk to one row per
salt. Each document then looks up its group by SHA-256 digest.

Edge cases: a missing text counts as empty, and empty texts are equal to each other. A missing id
loses against any other id of the same length. Rows that repeat both id and text all count as the
row that stays; ``drop_copies`` leaves one of them. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import BLANK, keep_rows, row_key, whole_text
from tessera.sources import load

SALTS = 16


def without_blanks(text: str | Column = "text") -> Column:
    return F.regexp_replace(whole_text(text), f"{BLANK}+", "")


def groups_of_equal_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``digest``, ``group_size`` and ``best``, the row that stays.

    Of equal texts, the one with the most code points stays, then the smallest id.
    """
    body = whole_text(text)
    best = F.struct((-F.char_length(body)).alias("order"), F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), *row_key(id_column, text))
    rows = docs.select(without_blanks(text).alias("content"), best.alias("best"), F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
    rows = rows.select(F.sha2("content", 256).alias("digest"), "content", "salt", "best")
    salted = rows.groupBy("digest", "content", "salt").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n"))
    merged = salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    return merged.select("digest", "group_size", "best")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The groups are stored before the lookup: adaptive execution splits a join on a hot digest
    only if neither side is the output of an aggregation on that digest.
    """
    groups = store_table(groups_of_equal_texts(docs, id_column, text))
    rows = docs.select(F.col(id_column), F.sha2(without_blanks(text), 256).alias("digest"), *row_key(id_column, text))
    own = (F.col("id_hash") == F.col("best.id_hash")) & (F.col("text_hash") == F.col("best.text_hash"))
    return rows.join(groups, "digest").select(
        rows[id_column], F.col("best.id").alias("keep_id"), "group_size", own.alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_rows(docs, groups_of_equal_texts(docs, id_column, text).select("best.id_hash", "best.text_hash"), id_column, text)


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts in the corpus."""
    return find_copies(load(spark, root, "documents"))
