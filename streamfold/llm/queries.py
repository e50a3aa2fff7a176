"""Corpus jobs over stored tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm import bpe, collocations, decontamination, language, language_model, pages, quality_classifier, quality_rules
from streamfold.llm import secrets, sharding, similarity, toxicity
from streamfold.llm.samples import labelled_texts
from streamfold.sources.tables import table

LABELLED_TEXTS = 4_000  # of each class, to learn a classifier from


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: held_out, score from 0 to 1, and predicted from 0.3 on."""
    docs, held = table(spark, tables_dir, "documents"), held_out(4, 2)
    labels = table(spark, tables_dir, "labels").where(~held)
    lexicon = toxicity.learn(labelled_texts(docs, labels, "toxic", LABELLED_TEXTS))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.score("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards of equal counts."""
    return sharding.shard_report(table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.token_digests(table(spark, tables_dir, "documents"), bpe.read_tokenizer(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents outside one fold."""
    docs, held = table(spark, tables_dir, "documents"), held_out(4, 2)
    model = language.learn(labelled_texts(docs, docs.where(~held), "lang", LABELLED_TEXTS // 8))
    found = docs.select("doc_id", held.alias("held_out"), language.identify("text", model).alias("best"))
    return found.select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions and a digest of the positions."""
    return secrets.span_report(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document and whether the rules keep it."""
    return quality_rules.judge(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: held_out, score from 0 to 1, and predicted from 0.3 on."""
    held = held_out(5, 0)
    # A few numbers for each document, kept so that texts are read once for fitting and scoring.
    stats = quality_classifier.with_statistics(table(spark, tables_dir, "documents")).checkpoint()
    labels = table(spark, tables_dir, "labels").where(~held).select("doc_id", "quality")
    model = quality_classifier.fit(stats.join(labels, "doc_id"), "quality")
    scored = stats.select("doc_id", held.alias("held_out"), quality_classifier.score("stats", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similarity.similar_groups(table(spark, tables_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of the benchmark, with the item, the place and a score."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's words are under a byte model and a word baseline."""
    docs, held = table(spark, tables_dir, "documents"), held_out(7, 2)
    scored = language_model.score(docs, docs.where(~held))
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    return pages.extract(table(spark, tables_dir, "pages"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best, over all documents."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
