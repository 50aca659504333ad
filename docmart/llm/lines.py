"""Drop the lines that a site repeats on many of its pages.

A line's weight is relative to its site: the pages that hold it divided by all
pages of the site. Menus, notices and slogans stand on a large part of a site's
pages, whatever its size. Short lines also repeat by chance; long ones do not, so
a far smaller part of the pages is enough for them. Uses DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import store

# Characters from which a line, of about ten words, does not repeat by chance.
LONG = 60


def _line_key(line: F.Column) -> F.Column:
    """96 bits name a line, so that counting moves no text; with them, whether it is long."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"), (F.length(line) >= LONG).alias("long"))


def repeated_lines(pages: DataFrame, ratio: float, long_ratio: float, min_pages: int) -> DataFrame:
    """``site, drop``: keys of the lines on more than ``ratio`` of a site's pages,
    and of the long lines on more than ``long_ratio`` of them. For long lines,
    pages of equal text count once: an article with copies is no notice, and
    would otherwise be lost in all of them.

    A site has at most 1 / ratio times as many of them as a page has such lines on
    average, so the list stays bounded however large the site is.
    """
    keys = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), lambda line: _line_key(F.trim(line))
    ))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", F.xxhash64("text").alias("page"), F.explode(keys).alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("n"), F.count_distinct("page").alias("texts"))
    long = F.col("line.long") & (F.col("texts") >= min_pages) & (F.col("texts") > long_ratio * F.col("pages"))
    often = counts.where(F.col("n") >= min_pages).join(totals, "site").where((F.col("n") > ratio * F.col("pages")) | long)
    return often.groupBy("site").agg(F.collect_list("line").alias("drop"))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    ratio: float = 0.1,
    min_pages: int = 5,
    long_ratio: float = 0.001,
) -> DataFrame:
    """Per page ``id_col, site_col, text_col, n_lines, n_dropped``: its text
    without the lines that stand on more than ``ratio`` of its site's pages, or
    ``long_ratio`` if they have at least ``LONG`` characters.

    Lines are compared without spaces at their ends; a line counts once per
    page; blank lines stay. A line on fewer than ``min_pages`` pages stays, since
    on a small site that says little. Pages without a site form one site. A null
    text stays null, with no lines. Repeated rows count as pages, but pages of equal
    text once for ``long_ratio``. Other columns are not read.
    """
    site = F.coalesce(F.col(site_col), F.lit(""))
    pages = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("own_site"), site.alias("site"), F.col(text_col).alias("text")
    )
    drop = store(repeated_lines(pages.select("site", "text"), ratio, long_ratio, min_pages), "repeated-lines")
    lines = F.split("text", "\n")
    stays = F.when(F.col("drop").isNull(), lines).otherwise(F.filter(
        lines, lambda line: (F.trim(line) == "") | ~F.array_contains("drop", _line_key(F.trim(line)))
    ))
    return (
        pages.join(drop, "site", "left")
        .select("id", "own_site", "text", stays.alias("stays"))
        .select(
            F.col("id").alias(id_col),
            F.col("own_site").alias(site_col),
            F.array_join("stays", "\n").alias(text_col),
            F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size(lines) - F.size("stays"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
