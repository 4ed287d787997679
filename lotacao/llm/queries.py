"""The text and embedding operators applied to whole tables: each query takes the session and the tables' folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.llm import language_model, lattice, nearest, packing, passages, pieces, pseudonyms, quality, sharding, simhash, token_counts, vector_codes


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's ``spark.lotacao.pseudonymSecret``; without one, a new random key, which links values within one run only."""
    return spark.conf.get("spark.lotacao.pseudonymSecret", None) or secrets.token_hex(16)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    asked = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return nearest.nearest_neighbours(asked, vectors)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counts = documents(spark, folder).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.assign_shards(rows, "doc_id", 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of each document, and the text decoded from it."""
    model = tokenizer("piece_bpe_32k.model")
    encoded = documents(spark, folder).select("doc_id", pieces.sampled_pieces("text", "doc_id", model).alias("pieces"))
    return encoded.withColumn("text", pieces.decoded_text("pieces", model))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(documents(spark, folder))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document by a model of six sevenths of them; the others are held out."""
    docs, remainder = documents(spark, folder).select("doc_id", "text"), F.crc32(F.col("doc_id").cast("string")) % 7
    model, counts = language_model.train(docs.filter(remainder != 2))
    return language_model.score(docs, model, counts).select(
        "doc_id", (remainder == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many a repeated passage takes out, and a digest of the rest."""
    cut = passages.without_repeats(documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    blank = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.regexp_replace("kept_text", blank, " "), r"\A | \z", "")
    words = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "))) + 1)
    return cut.select("doc_id", (words + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return documents(spark, folder).select("doc_id", pseudonyms.pseudonymized("text", pseudonym_key(spark)).alias("text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(documents(spark, folder), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = documents(spark, folder)
    judged = docs.select("doc_id", quality.quality("text", "lang", quality.language_references(docs)).alias("quality"))
    return judged.select("doc_id", "quality.*")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and that of its label."""
    codes = vector_codes.vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of each embedding among those of its label."""
    return lattice.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
