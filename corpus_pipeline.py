"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one of every group of near copies stays, documents that
repeat benchmark passages go, personal data is masked, and what is left is packed.
Every stage reads the table its predecessor wrote, so a stage can be run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import run_dir
from billfold.llm.decontaminate import is_contaminated, with_benchmark_matches
from billfold.llm.minhash import near_duplicates
from billfold.llm.packing import pack_documents
from billfold.llm.pii import masked, train_tagger
from billfold.llm.quality import fit_quality_model, quality_score
from billfold.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the labelled ones most like them vote down."""
    model = fit_quality_model(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, docs) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = near_duplicates(docs).where("not kept")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = with_benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~is_contaminated(F.col("benchmark_matches"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return docs.withColumn("text", masked(train_tagger(docs), docs)).withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the tokenized documents into sequences of power-of-two length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
