"""From dumped page lines to a directed link graph.

The order of work follows the cost of each step: the cheap name test runs
first in the JVM, only surviving pages cross into Python for the XML read,
and the link rules (decode, match, self-link test, trim) run again as JVM
expressions on the exploded hrefs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grackle.functions.html import hrefs_batches, nav_hrefs_batches, text_batches
from grackle.functions.text import control_trim
from grackle.session import small_batches, spread
from grackle.sources.pages import split_page_lines

# Relative links to html files: a leading dot, any path, then the target
# name (no tilde) before ".html".  Java regular-expression semantics.
LINK_PATTERN = "^\\..*/([^~]+)\\.html\\z"

# Page names that are kept: non-empty, without a tilde (namespace pages such
# as Talk~ or User~ are dropped).
NAME_PATTERN = "^[^~]+$"


def good_name(page) -> F.Column:
    """True for a trimmed page name that is non-empty and has no tilde."""
    c = F.col(page) if isinstance(page, str) else page
    return c.rlike(NAME_PATTERN)


def filter_pages(pages: DataFrame) -> DataFrame:
    """Keep split page lines whose trimmed name is non-empty with no '~'."""
    return pages.filter(good_name("page"))


def parse_pages(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Read each page's HTML as strict XML and collect container hrefs.

    Every column but ``html`` passes through; ``well_formed`` and ``hrefs``
    are added, and with ``with_text`` the containers' ``text``.  Rows cross
    into Python in Arrow batches.
    """
    fields = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(
        fields
        + [
            T.StructField("well_formed", T.BooleanType()),
            T.StructField("hrefs", T.ArrayType(T.StringType())),
        ]
        + [T.StructField("text", T.StringType())] * with_text
    )
    small_batches(pages.sparkSession)
    return spread(pages).mapInArrow(text_batches if with_text else hrefs_batches, schema)


def extract_links(pages: DataFrame) -> DataFrame:
    """hrefs inside the bodyContent containers of well-formed pages.

    ``pages`` are rows of :func:`filter_pages`.  One row per well-formed
    page: line_id, page, hrefs (in document order, repeats kept).
    """
    return (
        parse_pages(pages.select("line_id", "page", "html"))
        .filter(F.col("well_formed"))
        .select("line_id", "page", "hrefs")
    )


def link_candidates(links: DataFrame) -> DataFrame:
    """(src, dst) per matching href, repeats kept (see :func:`link_edges`)."""
    def target(href: F.Column) -> F.Column:
        return F.regexp_extract(F.coalesce(F.try_url_decode(href), href), LINK_PATTERN, 1)

    # Inside the array each href is decoded once; a filter on an exploded column would decode it again for each condition.
    return (
        links.select(F.col("page").alias("src"), F.explode(F.transform("hrefs", target)).alias("target"))
        .filter((F.col("target") != "") & (F.col("target") != F.col("src")))
        .select("src", control_trim("target").alias("dst"))
    )


def link_edges(links: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from collected hrefs.

    Per href, in order: form-decode as UTF-8 (raw text when decoding
    fails), match LINK_PATTERN, drop targets equal to the page name, trim
    the target.  A trimmed target equal to the page survives as a self-loop.
    """
    return link_candidates(links).distinct()


def accepted_pages(lines: DataFrame) -> DataFrame:
    """extract_links rows straight from dump lines (line_id, page, hrefs, crawled_at)."""
    split = split_page_lines(lines)
    named = split.filter(F.col("has_separator") & good_name("page"))
    parsed = parse_pages(named.select("line_id", "page", "html", "crawled_at"))
    return parsed.filter(F.col("well_formed")).select("line_id", "page", "hrefs", "crawled_at")


def classify_lines(lines: DataFrame, with_text: bool = False) -> DataFrame:
    """Every dump line with the first reason it yields no page, if any.

    Returns (line_id, name, crawled_at, dump_file, reason, hrefs): reason is
    'no_separator', 'bad_name', 'not_well_formed' or null for an accepted
    line, whose hrefs are then filled.  The dump is read once; only lines
    with a good name are parsed by the XML reader.  ``with_text`` adds the
    text inside the page's containers.
    """
    split = split_page_lines(lines)
    eligible = F.coalesce(F.col("has_separator") & good_name("page"), F.lit(False))
    parsed = parse_pages(
        split.select(
            "line_id", "page", F.when(eligible, F.col("html")).alias("html"), "crawled_at", "dump_file", "has_separator",
            eligible.alias("eligible"),
        ),
        with_text,
    )
    reason = (
        F.when(~F.col("has_separator"), F.lit("no_separator"))
        .when(~F.col("eligible"), F.lit("bad_name"))
        .when(~F.col("well_formed"), F.lit("not_well_formed"))
    )
    return parsed.select(
        "line_id",
        F.col("page").alias("name"),
        "crawled_at",
        "dump_file",
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("hrefs")).alias("hrefs"),
        *["text"] * with_text,
    )


def accepted_links(classified: DataFrame) -> DataFrame:
    """extract_links rows from :func:`classify_lines` output."""
    return classified.filter(F.col("reason").isNull()).select(
        "line_id", F.col("name").alias("page"), "hrefs", "crawled_at"
    )


def rejected_page_lines(classified: DataFrame) -> DataFrame:
    """Lines that yield no page: (line_id, name, reason)."""
    return classified.filter(F.col("reason").isNotNull()).select("line_id", "name", "reason")


def nav_links(pages: DataFrame) -> DataFrame:
    """Links inside each web page's ``<nav>`` element, read as lenient HTML.

    Returns (page_id, url, href, position) with one row per link; pages
    without navigation links give no row.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        nav_hrefs_batches, "page_id long, url string, hrefs array<string>"
    )
    return parsed.select(
        "page_id", "url", F.posexplode("hrefs").alias("position", "href")
    ).select("page_id", "url", (F.col("position") + 1).alias("position"), "href")
