"""Drop documents whose text another document repeats exactly.

Copies are combined in three steps, so that a text held by a third of all rows
never meets in one task: map tasks combine their own rows, salted groups merge
what map tasks found, and a last step merges the few winners of the salts.
Digests only route rows; all steps compare whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.tables import store

SALTS = 16


def _salt(salts: int) -> F.Column:
    return F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")


def _digest(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Say of every row which row of its group of equal texts stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per input
    row. The largest id of a group stays; a null text counts as an empty one; a
    null id stays only where a group has no other. If rows repeat both id and
    text, one of them is kept. Other columns are not read. Two texts with one
    digest stop the job instead of losing a document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = docs.select("id", "text", _digest(F.col("text")).alias("digest"))
    salted = (
        keyed.groupBy("digest", _salt(salts), "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    )
    texts = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    collision = F.raise_error(F.lit("two texts share a digest"))
    # Stored, so that Spark can split a digest of very many rows in the join.
    winners = store(
        texts.groupBy("digest").agg(
            F.when(F.count("*") == 1, F.max("keep_id")).otherwise(collision).alias("keep_id"),
            F.max("size").alias("group_size"),
        ),
        "exact-winners",
    )
    same_row = Window.partitionBy("digest", "id").orderBy("digest")
    rows = keyed.select("id", "digest", F.row_number().over(same_row).alias("copy"))
    return rows.join(winners, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One whole row per distinct text, that of the largest id.

    Keeps all columns. Null and empty texts are one text; the row that stays
    keeps its own. Among rows that also share the id, any one stays.
    """
    text = F.col(f"`{text_col}`")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    keyed = docs.select(
        F.coalesce(text, F.lit("")).alias("text"),
        F.struct(F.col(f"`{id_col}`").alias("id"), text.isNull().alias("was_null"), F.struct(*rest).alias("rest"))
        .alias("row"),
    ).withColumn("digest", _digest(F.col("text")))
    # max_by passes over null ids, so a group that has no other keeps any row.
    best = F.coalesce(F.max_by("row", "row.id"), F.first("row")).alias("row")
    salted = keyed.groupBy("digest", _salt(salts), "text").agg(best)
    stays = salted.groupBy("digest", "text").agg(best)
    return stays.select(*[
        F.when(~F.col("row.was_null"), F.col("text")).alias(c) if c == text_col else F.col(f"row.rest.`{c}`").alias(c)
        for c in docs.columns
    ])
