"""The corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, location) and returns a DataFrame; ``docs`` is what the
stage before it kept, and ``location`` holds the corpus tables. All but the last stage
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.llm import bit_groups, packing, personal_data, quality_grades
from wattbook.llm.tables import read_table, saved
from wattbook.llm.tokens import default_tokenizer


def select_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents that the quality model expects to be good."""
    ratings = quality_grades.ratings_of_labels(read_table(spark, location, "labels"))
    model = quality_grades.fit_grades(docs, ratings, n_grades=3)
    return quality_grades.select_documents(docs, model, grade=2)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return bit_groups.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    clean = personal_data.redact(docs, personal_data.fit_judge(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of one length."""
    return packing.pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", select_good),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next starts."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
