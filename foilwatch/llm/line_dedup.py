"""Boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import broadcast_if_small


def _line_keys(host: Column, text: Column) -> Column:
    """A hash for each line of a text, by which equal lines of a site meet. White space around a line
    doesn't count; blank lines have a null."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r\f"))
        return F.when(bare != "", F.xxhash64(host, bare))

    return F.transform(F.split(text, "\n"), key)


def boilerplate_lines(
    pages: DataFrame, host_column: str, text_column: str, ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """(host, line_key, pages, site_pages): the lines that are on more than `ratio` of their site's
    pages and on `min_pages` at least. A null host is a site of its own."""
    pages = pages.select(F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    sites = pages.groupBy("host").agg(F.count("*").alias("site_pages")).withColumnRenamed("host", "site")
    return (
        pages.select("host", F.explode(F.array_distinct(_line_keys(F.col("host"), F.col("text")))).alias("line_key"))
        .where("line_key is not null")
        .groupBy("host", "line_key")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
        .join(sites, F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("pages") > ratio * F.col("site_pages"))
        .drop("site")
    )


def without_boilerplate(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = 0.1,
    min_pages: int = 3,
    dropped_column: str | None = None,
) -> DataFrame:
    """The pages without their boilerplate lines; rows and other columns stay as they are.

    A line goes from every page of a site if more than `ratio` of the site's pages hold it, and
    `min_pages` at least, since a line on one or two pages of a tiny site is no pattern yet. A page counts
    once for a line that it repeats. Blank lines stay. A page of boilerplate alone is left with an
    empty text, a null text stays null. `dropped_column` names a column for the number of lines
    dropped, if it is wanted.

    A site has at most 1 / `ratio` times as many boilerplate lines as its average page has lines, so
    each site's lines travel as one short list.
    """
    host, lines, gone = "_site", "_gone_lines", "_lines"
    sites = (
        boilerplate_lines(pages, host_column, text_column, ratio, min_pages)
        .groupBy(F.col("host").alias(host))
        .agg(F.collect_list("line_key").alias(gone))
    )
    joined = pages.join(
        broadcast_if_small(sites, F.size(gone)), F.col(host_column).eqNullSafe(F.col(host)), "left"
    )
    keyed = F.arrays_zip(
        F.split(text_column, "\n").alias("line"), _line_keys(F.col(host_column), F.col(text_column)).alias("key")
    )
    kept = F.filter(keyed, lambda x: x["key"].isNull() | ~F.array_contains(gone, x["key"]))
    result = joined.withColumn(lines, F.when(F.col(gone).isNotNull(), kept))
    if dropped_column:
        dropped = F.size(F.split(text_column, "\n")) - F.size(lines)
        result = result.withColumn(dropped_column, F.when(F.col(lines).isNull(), 0).otherwise(dropped))
    cleaned = F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(F.array_join(F.col(lines)["line"], "\n"))
    return result.withColumn(text_column, cleaned).drop(host, lines, gone)
