"""Corpus jobs: each applies one operator to a whole table of the corpus folder.

Every job takes (spark, location), where ``location`` holds ``<table>.parquet``.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.session import new_work_path

from . import (
    bit_groups,
    collocations,
    packing,
    personal_data,
    piece_counts,
    prefix_bpe,
    quality_grades,
    token_files,
    vector_graph,
    vector_groups,
)
from .tables import read_table
from .tokens import default_tokenizer

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def near_duplicate_groups_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group."""
    groups = bit_groups.near_groups(read_table(spark, location, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens; one row per piece, with a
    checksum of its ids."""
    pieces = packing.pack_documents(
        read_table(spark, location, "documents"), default_tokenizer(BYTE_LEVEL))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files_job(spark: SparkSession, location: str) -> DataFrame:
    """The corpus written as compressed token files and read back; one row per
    document, with its place in the corpus and a checksum of its ids."""
    path = new_work_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, location, "documents"), path, default_tokenizer(BYTE_LEVEL))
    docs = token_files.read_token_files(spark, path).select(
        "part", "segment", "doc_id", "segment_start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return docs.join(token_files.segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("segment_start")).alias("start"), "n_tokens", "ids_crc32")


def piece_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """How many unigram pieces each whole document takes."""
    vocabulary = piece_counts.sentencepiece_vocabulary(default_tokenizer(PIECES))
    return piece_counts.count_pieces(read_table(spark, location, "documents"), vocabulary)


def word_tokens_job(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text they decode to."""
    encoded = prefix_bpe.encode_documents(
        read_table(spark, location, "documents"), default_tokenizer(WORD_LEVEL), decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors_job(spark: SparkSession, location: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth id, among all others."""
    return vector_graph.nearest_neighbours(
        read_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_grades_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document's expected grade, its chance of being good, and the selection.

    The model is fitted on a bounded sample of the labelled documents.
    """
    docs = read_table(spark, location, "documents")
    ratings = quality_grades.ratings_of_labels(read_table(spark, location, "labels"))
    model = quality_grades.fit_grades(docs, ratings, n_grades=3)
    return quality_grades.grade_documents(docs, model, grade=2)


def personal_data_job(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs))
    counts = [personal_data.count_of(kind, "base_spans").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.spans_text("base_spans"), 256).alias("base_sha256"),
        personal_data.spans_text("spans").alias("spans"))


def collocations_job(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language.
    """
    return collocations.collocations(read_table(spark, location, "documents")).withColumnRenamed("uses", "a")


def vector_groups_job(spark: SparkSession, location: str) -> DataFrame:
    """Every vector's links at a cosine of at least 0.9, and the smallest id of its group."""
    groups = vector_groups.near_vectors(read_table(spark, location, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
