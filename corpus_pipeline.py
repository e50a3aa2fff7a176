"""Prepare a training corpus: five stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, tables_dir), works on all documents its predecessor kept and
returns them with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm import bpe, decontamination, quality_rules, secrets, similarity
from streamfold.session import scratch_dir
from streamfold.sources.tables import table

# Short texts are kept: these rules ask only for a word.
RULES = tuple(rule._replace(least=1) if rule.measure == "n_words" else rule for rule in quality_rules.RULES)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return quality_rules.keep_good(docs, RULES)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the least doc_id stays."""
    groups = similarity.similar_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item go."""
    return decontamination.remove_leaks(docs, table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials in the texts are replaced by a mark; n_chars follows."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    tokenizer = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "text", bpe.round_trip("text", tokenizer).alias("coded"))
    exact = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the result of the last."""
    docs, out = table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
