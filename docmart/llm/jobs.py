"""Corpus jobs over a folder of tables, one function ``(spark, tables_dir)`` each.

Each job applies one operator to a whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import (
    decontaminate,
    exact,
    language,
    licenses,
    lines,
    near,
    packing,
    pages,
    phrases,
    quality,
    secrets,
    token_counts,
)
from docmart.llm.tables import in_fold
from docmart.session import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows of 13 words in every document, and whether they make it
    contaminated: at least one word in twenty lies inside one."""
    found = decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
        "spans",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.mark_copies(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the
    labels; the documents of the last quarter are marked as held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    model = quality.train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the
    others are marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = language.train_languages(docs.where(~held_out))
    predicted = language.predict_languages(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three base kinds, and all spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    base = [rule.name for rule in secrets.BASE_RULES]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(of_base), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines its source repeats: on over a tenth of its
    documents, or a thousandth for long lines."""
    return lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages_table = read_table(spark, tables_dir, "pages")
    model = pages.train_labeller(pages_table)
    found = pages.extract_text(pages_table.select(F.struct("page_id", "url").alias("page"), "html"), model, "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and span."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often stand together only."""
    return phrases.find_phrases(read_table(spark, tables_dir, "documents"))
