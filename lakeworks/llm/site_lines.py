"""Boilerplate lines by how many of a site's own pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.staging import stage

UNSEEN = r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->"
BLOCK_TAGS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main"
    r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block element; null stays null."""
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(html, UNSEEN, ""), BLOCK_TAGS, "\n"), "<[^>]*>", ""),
        r"\s*\n\s*",
        "\n",
    )


def drop_site_boilerplate(pages: DataFrame, site: str, page: str, max_ratio: float = 0.1) -> DataFrame:
    """Drop from `text` the lines that two or more, and over `max_ratio`, of the pages of the same `site` carry.

    Each such line stays in the page with the least id, `page`, that carries it, so that no text vanishes: a story whose
    copies fill a site is left whole in one of them. A hash of the text stands in for a missing id, and rows with
    equal ids stay alike. A line counts once for each page; blank lines stay. Returns all rows and columns of `pages`, with `text` shortened; a
    null text or a page without a site stays as it is. Lines are compared by 64-bit hash.

    A site has at most (mean lines of a page) / `max_ratio` such lines, however many pages it has, so they
    travel as one short array for each site, and whole texts are never regrouped by line.
    """
    kind = "string" if isinstance(pages.schema[page].dataType, T.StringType) else "long"
    key = F.coalesce(F.col(page).cast(kind), F.xxhash64("text").cast(kind)).alias("key")
    known = pages.where(F.col(site).isNotNull())
    totals = known.groupBy(F.col(site).alias("site")).agg(F.count("*").alias("pages"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line)))
    seen = known.select(F.col(site).alias("site"), key, F.explode(lines).alias("line"))
    common = seen.groupBy("site", "line").agg(F.count("*").alias("n"), F.min("key").alias("keeper")).where(F.col("n") > 1)
    frequent = common.join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
    dropped = frequent.groupBy("site").agg(F.collect_list("line").alias("dropped"), F.collect_list(F.struct("line", "keeper")).alias("keepers"))

    columns = [F.struct("*").alias("page"), F.col(site).alias("site"), key]
    rows = pages.select(*columns).join(stage(dropped, "site-lines"), "site", "left")

    def stays(line: Column) -> Column:
        kept_here = F.array_contains("keepers", F.struct(F.xxhash64(line).alias("line"), F.col("key").alias("keeper")))
        return (F.trim(line) == "") | ~F.array_contains("dropped", F.xxhash64(line)) | kept_here

    kept = F.array_join(F.filter(F.split("page.text", "\n"), stays), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("page.text")).otherwise(kept)
    return rows.select(*[text.alias(c) if c == "text" else F.col("page")[c].alias(c) for c in pages.columns])
