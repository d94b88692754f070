"""Each operator applied to a folder of tables; every job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, licenses, line_dedup, mixing, near_dedup, packing, pii, quality, storage, token_files, toxicity, vector_search


def word_tokenizer() -> str:
    """The word-end tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and describes each document as it reads back, to verify the files."""
    path = storage.new_folder(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, word_tokenizer())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document and digests both results, to compare encoders."""
    coded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), word_tokenizer())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    rows = packing.packed(_table(spark, folder, "documents"), byte_tokenizer())
    length = (F.octet_length("ids") / 4).cast("bigint").alias("length")
    return rows.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, beside its source's target."""
    mix = mixing.mixed(_table(spark, folder, "documents"))
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for each hundredth embedding, to measure approximate indexes against."""
    return vector_search.nearest(_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return quality.judged(_table(spark, folder, "documents")).select(*columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks those that measure the model."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    done = line_dedup.without_repeated_lines(_table(spark, folder, "documents"))
    return done.select("document.doc_id", "document.text", "n_lines", "n_removed")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = _table(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.train(documents))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, with its place."""
    return licenses.find_licenses(_table(spark, folder, "documents"))
