"""Drop lines that much of a site repeats: menus, notices, footers.

How common a line is depends on the size of its site, so the number of pages that hold it
is divided by the pages of the site. A site can have only few lines above the ratio (at
most the mean number of lines a page, divided by the ratio), hence they fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags that end a line, and everything else that is not text.
LINE_TAGS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|title|body|html)\b[^>]*>"
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"


def page_text(html: Column) -> Column:
    """The text of a page, one line for each block; entities stay as they are."""
    shown = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), LINE_TAGS, "\n")
    return F.regexp_replace(shown, r"</?[A-Za-z][^>]*>|<[!?][^>]*>", "")


def page_host(url: Column) -> Column:
    """The host of a web address, in lower case; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def drop_site_lines(pages: DataFrame, site: str, text: str, ratio: float = 0.1, by_chance: float = 1.6,
                    first_by: str | None = None) -> DataFrame:
    """Drop every line that more than ``ratio`` of its site's pages have, and ``by_chance`` pages
    besides. That matters on small sites only, where two pages can share a line by chance: it
    takes three of four pages, four of 20 and 12 of 100.

    Lines are compared without the white space around them; blank ones stay. Returns all
    rows and columns of ``pages``, with what is left of the text in ``text``. Null and empty
    texts stay as they are but count as a page. Rows without a site form one of their own.
    Pages of a site with the same text count as one, so copies do not make a text common.

    Changed copies of a text share most of their lines, as pages with a menu do. With
    ``first_by``, a column of ids, no line is lost to a site for that: the page with the
    smallest id keeps it, and a page that would lose all of its lines stays as it is."""
    line = "xxhash64(trim(BOTH ' \\t\\r' FROM x))"
    rows = pages.select(F.struct("*").alias("row"), F.col(site).alias("site"),
                        F.split(F.col(text), "\n").alias("lines"))
    keys = F.expr(f"array_distinct(transform(filter(lines, x -> x rlike '\\\\S'), x -> {line}))")
    page = F.col("row")[first_by] if first_by else F.lit(0)
    texts = rows.groupBy("site", F.xxhash64(F.coalesce(F.col("row")[text], F.lit(""))).alias("print")).agg(
        F.min(page).alias("page"), F.first(F.coalesce(keys, F.array().cast("array<long>"))).alias("keys"))
    keyed = texts.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("key"))
    counts = keyed.groupBy("site", "key").agg(F.count("*").alias("n"), F.min("page").alias("page"))
    # The null key stands for the page itself, so its count is the size of the site.
    sizes = counts.where("key is null").select(F.col("site").alias("whole"), F.col("n").alias("pages"))
    common = (counts.where("key is not null and n >= 2")
              .join(sizes, F.col("site").eqNullSafe(F.col("whole"))).where(F.col("n") > ratio * F.col("pages") + by_chance)
              .groupBy("whole").agg(F.collect_list("key").alias("common"),
                                    F.collect_list(F.xxhash64("key", "page")).alias("firsts")))
    stays = f"not array_contains(common, {line})"
    if first_by:
        stays += f" or array_contains(firsts, xxhash64({line}, row.`{first_by}`))"
    rest = F.array_join(F.expr(f"filter(lines, x -> {stays})"), "\n")
    joined = rows.join(common, F.col("site").eqNullSafe(F.col("whole")), "left").withColumn(
        "rest", F.when(F.col("common").isNull(), F.col("row")[text]).otherwise(rest))
    left = F.when(F.col("rest").rlike(r"\S"), F.col("rest")).otherwise(F.col("row")[text]) if first_by else F.col("rest")
    return joined.select(*(left.alias(c) if c == text else F.col("row")[c].alias(c) for c in pages.columns))


def clean_pages(pages: DataFrame) -> DataFrame:
    """The text of every page without the lines that its site repeats, and how many lines
    it had and kept: page_id, url, text, n_lines, n_kept."""
    texts = pages.select("page_id", "url", page_host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text"))
    texts = texts.withColumn("n_lines", _filled_lines(F.col("text")))
    return drop_site_lines(texts, "host", "text").select(
        "page_id", "url", "text", "n_lines", _filled_lines(F.col("text")).alias("n_kept"))


def _filled_lines(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"(?m)^.*\S.*$")), F.lit(0)).cast("long")
