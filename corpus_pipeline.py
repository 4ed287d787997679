"""Corpus preparation: quality rules, near duplicates, repeated passages, personal data, packing.

Each stage takes what its predecessor kept. The stages before packing return the columns of documents, whatever
others these have. Those that look for copies tell rows apart by a key, which the first stage adds as the last column,
as a doc_id may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.llm import packing, passages, pseudonyms, quality, simhash
from lotacao.llm.queries import pseudonym_key, tokenizer
from lotacao.plans.workspace import run_folder

#: Most bytes of a batch of texts handed to Python. A task holds several copies of a batch, inside and outside Spark's heap.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit for batches to ``BATCH_BYTES``; Spark reads it when a stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row with a unique key."""
    bound_batches(spark)
    references = quality.language_references(docs)
    kept = docs.filter(quality.quality("text", "lang", references)["kept"])
    key = "row_key"
    while key in (c.lower() for c in docs.columns):
        key += "_"
    return kept.withColumn(key, F.monotonically_increasing_id())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest doc_id, and of equal ones the first."""
    bound_batches(spark)
    keyed = docs.select(F.col(docs.columns[-1]).alias("key"), "doc_id", "text", F.struct("*").alias("document"))
    # Rows without a doc_id come last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    marked = simhash.near_duplicates(keyed.select(order.alias("doc_id"), "text"))
    first = marked.filter("doc_id.key = component_id.key").select("doc_id.key")
    return keyed.join(first, "key", "left_semi").select("document.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated passages and the key; one that consists of repeats goes."""
    bound_batches(spark)
    key = docs.columns[-1]
    keyed = docs.select(F.col(key).alias("doc_id"), "text", F.struct("*").alias("document"))
    cut = passages.without_repeats(keyed)
    left = cut.filter((F.col("n_removed") == 0) | (F.col("kept_text") != ""))
    document = F.col("document").withField("text", F.col("kept_text"))
    return with_text(left.select(document.alias("document")).select("document.*").drop(key), F.col("text"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data, by the session's key."""
    return with_text(docs, pseudonyms.pseudonymized("text", pseudonym_key(spark)))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in sequences of 2,048 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and n_chars in step with it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
