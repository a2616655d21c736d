"""Turn raw documents into packed training sequences.

Each stage gets the documents that the one before it kept and returns them with the same
columns; the last one returns the packed pieces. ``run`` stores every stage's result in the
session's shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchmart.llm.batches import read_table
from benchmart.llm.decontamination import decontaminate
from benchmart.llm.near_duplicates import drop_near_duplicates
from benchmart.llm.packing import pack_documents
from benchmart.llm.secret_scan import mask_secrets
from benchmart.llm.tokens import tokenizer_path
from benchmart.llm.toxicity import drop_toxic, labelled_sample, learn_insults, training_labels
from benchmart.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the grammar learned from the labels finds toxic."""
    labels = training_labels(read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, learn_insults(labelled_sample(docs, labels)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
