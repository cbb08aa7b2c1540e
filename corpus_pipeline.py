"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes (spark, documents, folder of the
raw tables) and returns the documents it keeps, the last one packed sequences.
Every stage is written to the shared checkpoint folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.decontamination import decontaminated
from martforge.llm.line_dedup import without_repeated_lines
from martforge.llm.packing import packed
from martforge.llm.quality_rules import passing
from martforge.llm.simhash import without_near_duplicates
from martforge.llm.text import saved


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike the rest of their source."""
    return passing(documents)


def line_dedup(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier line up to a few edits, and documents made of nothing else."""
    return without_repeated_lines(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(documents)


def decontamination(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminated(documents, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def packing(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packed(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents table of the folder."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name.lower().replace(" ", "-"))
    return documents
