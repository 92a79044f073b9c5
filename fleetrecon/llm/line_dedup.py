"""Removing the lines that a site repeats on many of its pages.

Menus, footers and notices stand on many of a site's pages; content doesn't.  The share of a line is
counted over the other pages of the site: seen from a page that has it, how many others do.  The line
goes from every page of the site if this share is above the given ratio with 97.5% confidence.  So one
rule serves sites of every size: a footer on both pages of a small site goes, while a line that two of
five pages share may be chance, and what stands on one page alone always stays.

All work is done by DataFrame functions; lines are counted by their 64-bit hash, so only numbers are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.words import WORD
from fleetrecon.plans import versions


Z = 1.96  # standard deviations that the confidence bound lies below the share


def lower_bound(found: Column, of: Column) -> Column:
    """The lower end of the Wilson interval for a share; NULL if there is nothing to count."""
    n = F.when(of > 0, of.cast("double"))
    p = found / n
    spread = F.sqrt(p * (1 - p) / n + Z * Z / (4 * n * n))
    return (p + Z * Z / (2 * n) - Z * spread) / (1 + Z * Z / n)


def site_boilerplate(pages: DataFrame, text: str, site: str, max_ratio: float) -> DataFrame:
    """(site, boilerplate): per site with any, the hashes of the lines that surely stand on more than
    ``max_ratio`` of its pages.

    Pages with equal text count as one page, or copies of a page would turn its content into
    boilerplate.  Lines without a word don't count.  A site's list is short whatever its size:
    it can't hold more lines than an average page has, divided by ``max_ratio``."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    hashed = pages.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
    )
    # Every page gets a NULL line besides its own, which counts the site's pages.
    page_itself = F.array(F.lit(None).cast("long"))
    all_lines = F.coalesce(F.concat(page_itself, F.col("lines")), page_itself)
    seen = hashed.select("site", "page", F.explode(all_lines).alias("line")).distinct()
    counts = seen.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    sites = counts.filter(F.col("line").isNull()).select(
        F.col("site").alias("of"), F.col("n").alias("site_pages")
    )
    common = counts.filter(F.col("line").isNotNull() & (F.col("n") > 1))
    return (
        common.join(sites, F.col("site").eqNullSafe(F.col("of")))
        .filter(lower_bound(F.col("n") - 1, F.col("site_pages") - 1) > max_ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    run_dir: str,
    text: str = "text",
    site: str = "source",
    max_ratio: float = 0.05,
) -> DataFrame:
    """One row per page: ``page``, a struct of all its columns as they were, and ``kept_text``,
    its text without the lines that :func:`site_boilerplate` finds for its site.

    Lines that belong to the content, such as a closing brace in code, stand on some pages in a hundred
    of a mixed site; the default ratio lies above them.

    The other lines keep their order and line breaks.  A NULL text stays NULL; a page of
    boilerplate alone gets an empty text.  Pages without a site form one site."""
    found = versions.write_table(
        site_boilerplate(pages, text, site, max_ratio), f"{run_dir}/boilerplate"
    )
    rows = pages.select(F.struct("*").alias("page"), F.col(site).alias("of"))
    joined = rows.join(found, F.col("of").eqNullSafe(F.col("site")), "left")

    def kept(lines: Column) -> Column:
        return F.filter(lines, lambda x: ~F.array_contains("boilerplate", F.xxhash64(x)))

    whole = F.col("page").getField(text)
    return joined.select(
        "page",
        F.when(F.col("boilerplate").isNull(), whole)
        .otherwise(F.array_join(kept(F.split(whole, "\n")), "\n"))
        .alias("kept_text"),
    )
