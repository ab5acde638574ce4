"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes (spark, docs, root), works on every document that the stage
before it kept, and returns documents with the same columns; the last returns
the packed training sequences.  ``run`` writes each stage's result to the shared
folder as Parquet, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import language_id, near_duplicates, packing, passages, quality_classifier
from saleslake.session import write_shared

#: The columns of documents, which every stage but the last returns; others are dropped at the start of a stage.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: A text stays if its score is this share of what is usual in its language.
#: Filters explain most n-grams of languages with spaces, but few of those written without.
LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages."""
    docs = docs.select(COLUMNS)
    filters = language_id.learn_languages(docs)
    # One row for each language is broadcast; one too rare to have a usual score keeps all its texts.
    usual = F.broadcast(language_id.usual_scores(docs).withColumnRenamed("lang", "lang_pred"))
    judged = language_id.predict_languages(docs, filters, keep_text=True).join(usual, "lang_pred", "left")
    least = LEAST_LANGUAGE_SCORE * F.coalesce("usual", F.lit(0.0))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= least)
    return judged.where(known).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, accepts."""
    docs = docs.select(COLUMNS)
    model = quality_classifier.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    judged = quality_classifier.score_quality(docs, model, keep_text=True)
    return judged.where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 80 % or more."""
    # Ids may repeat or be missing, so rows are grouped by a number of their own.
    rows = write_shared(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), shingle=5, percent=80)
    others = write_shared(groups.where("NOT kept").select(F.col("doc_id").alias("row"), "component_id"), "near-duplicates")
    members = others.union(others.select("component_id", "component_id").distinct()).join(rows.select("row", "doc_id"), "row")
    # The smallest id of a group stays.
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    gone = members.join(first.select("first.row"), "row", "left_anti")
    return rows.join(gone.select("row"), "row", "left_anti").select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    docs = docs.select(COLUMNS)
    cut = passages.remove_repeated_passages(docs)
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary_file())


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_shared(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
