"""Removal of lines that most pages of a site repeat.

For every host, the pages that contain a line are counted once each and divided by
the host's pages. Menus, notices and footers reach a high share; text does not. A
host keeps only the hashes of lines above the share, and there are never more than
(lines of an average page / share) of them, so the set joined to its pages stays
small however many pages it has. The pages' own text is never exploded or shuffled
by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted


def html_lines(html: Column) -> Column:
    """The text of a page, one block element a line."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(
        text, r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|tr|table|br|nav|article|title|head|body|footer|header|section)\b[^>]*>",
        "\n")
    return F.regexp_replace(text, r"<[^>]*>", "")


def lines_of(text: Column) -> Column:
    """The trimmed, non-empty lines of ``text``; none if it is null."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, id_col: str, host_col: str, text_col: str,
                    max_share: float = 0.3, min_pages: int = 2) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``n_lines``, ``n_dropped`` and ``text``, the
    lines that stay.

    A line goes if it is on at least ``min_pages`` pages of its host and on more than
    ``max_share`` of them. With two pages as the least, only a host's single page is spared
    for want of others. Pages without a host are compared with nothing and keep all their lines. Order and repeats of the lines that stay are kept.
    """
    rows = pages.select(pages[id_col].alias("id"), F.lower(pages[host_col]).alias("host"),
                        lines_of(pages[text_col]).alias("lines"))
    known = rows.filter(F.col("host").isNotNull())
    # The page itself is counted as one more "line", null, which gives the host's total.
    marks = F.concat(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))),
                     F.array(F.lit(None).cast("long")))
    counts = persisted(known.select("host", F.explode(marks).alias("line"))
                       .groupBy("host", "line").agg(F.count("*").alias("n"))
                       .filter((F.col("n") >= min_pages) | F.col("line").isNull()))
    totals = counts.filter(F.col("line").isNull()).select("host", F.col("n").alias("pages"))
    repeated = persisted(counts.filter(F.col("line").isNotNull()).join(totals, "host")
                         .filter(F.col("n") > max_share * F.col("pages"))
                         .groupBy("host").agg(F.collect_list("line").alias("repeated")))
    none = F.array().cast("array<bigint>")
    stay = F.filter("lines", lambda line: ~F.array_contains(F.col("repeated"), F.xxhash64(line)))
    return (rows.join(repeated, "host", "left")
            .withColumn("repeated", F.coalesce("repeated", none))
            .select(F.col("id").alias(id_col), "host", F.size("lines").alias("n_lines"), "lines", stay.alias("stay"))
            .select(id_col, "host", "n_lines", (F.col("n_lines") - F.size("stay")).alias("n_dropped"),
                    F.array_join("stay", "\n").alias("text")))
