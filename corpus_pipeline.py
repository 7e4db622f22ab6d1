"""From a raw document table to packed training sequences.

Each stage works on everything its predecessor kept: documents of low quality go, then exact
copies, near copies, and passages that repeat across documents; what is left is packed into
sequences. Stages are written as Parquet in the shared state folder and read again, so a lost
executor never sends a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm import exact_dedup, packing, quality_rules, repeated_passages, simhash
from tessera.sources import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ at most in blanks."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, three differing bits."""
    return simhash.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages of 200 bytes or more that also occur elsewhere.

    ``n_chars`` follows the shorter text; a document that consists of such passages stays, empty.
    """
    rest = repeated_passages.remove_repeats(docs, "text string", lambda whole, kept, spans: (kept.decode("utf-8", "ignore"),))
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of at most 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir))
    return docs
