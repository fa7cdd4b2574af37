"""From raw documents to a tokenized training mix, in five stored stages.

Toxic documents go, then exact copies, then near-duplicates; what is left is
mixed to the sources' target weights and tokenized.  Each stage reads the
Parquet table that the one before it wrote.

A null text counts as empty, and an empty text has no ids; rows that repeat a
text leave one row before the mix, which may then repeat it by weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.llm.block_naming import drop_copies
from firmstat.llm.byte_bpe import ByteBpe
from firmstat.llm.mixing import mix
from firmstat.llm.order_minhash import drop_near_copies
from firmstat.llm.toxicity import drop_toxic
from firmstat.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    coded = ByteBpe(spark).round_trip(F.col("text")).alias("coded")
    encoded = docs.select("doc_id", "lang", "source", "text", coded).select("doc_id", "lang", "source", "text", "coded.*")
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the tokenized mix."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
