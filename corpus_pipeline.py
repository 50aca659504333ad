"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the one
before it kept, and returns the documents that it keeps, with all their columns;
the last returns packed pieces. ``run`` writes each stage's result to the shared
work folder, so a stage that is run again need not repeat the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import decontaminate, exact, near, packing, quality
from docmart.llm.tables import store
from docmart.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    # The labels belong to the raw corpus, so the model learns from that.
    model = quality.train_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.ACCEPT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return near.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
