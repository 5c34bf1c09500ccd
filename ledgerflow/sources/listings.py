"""Stored HTML index pages: anchor links, the newest year folder, archives to fetch.

Pages are rows of (url, html). Link extraction is a handful of regular
expressions evaluated per row on the JVM; the links of a page stay in that
page's row until exploded, so no step gathers pages or links in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import top_k

_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT_BODY = r"(?is)(<script\b[^>]*>).*?(</script\s*>)"
# A quoted value can hold ">".
_ANCHOR_TAG = r"""(?is)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>"""
# A tag's attributes one after another, so that text inside a value is never taken for a name.
_ATTRIBUTE = r"""(?s)[\s/]*([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?"""
_IS_HREF = r"(?i)^[\s/]*href\s*="

MAX_YEARS_BACK = 10


def strip_comments_and_scripts(html: F.Column) -> F.Column:
    """Remove HTML comments and the bodies of script elements."""
    no_comments = F.regexp_replace(html, _COMMENT, "")
    return F.regexp_replace(no_comments, _SCRIPT_BODY, "$1$2")


def listing_links(pages: DataFrame) -> DataFrame:
    """Every anchor with an href, in page order: url, position (from 1), href as written."""
    tags = F.regexp_extract_all(strip_comments_and_scripts(F.col("html")), F.lit(_ANCHOR_TAG), 0)

    def href(tag: F.Column) -> F.Column:
        # The first attribute of a name counts.
        attributes = F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 0)
        return F.get(F.filter(attributes, lambda a: a.rlike(_IS_HREF)), F.lit(0))

    found = F.filter(F.transform(tags, href), lambda attribute: attribute.isNotNull())
    written = F.regexp_replace(F.regexp_replace("_href", r"(?s)^[^=]*=\s*", ""), r"""(?s)^(["'])(.*)\1\z""", "$2")
    return pages.select("url", F.posexplode(found).alias("_at", "_href")).select(
        "url", (F.col("_at") + 1).cast("int").alias("position"), written.alias("href")
    )


def root_url(pages: DataFrame) -> F.Column:
    """Scalar subquery: the url that is the shortest prefix of every other url, else NULL."""
    shortest = pages.agg(F.min_by("url", F.length("url"))).scalar()
    return pages.agg(F.when(F.min(F.col("url").startswith(shortest)), F.first(shortest))).scalar()


def root_page(pages: DataFrame) -> DataFrame:
    """The root index page (one row or none)."""
    return pages.where(F.col("url") == root_url(pages))


def latest_year(pages: DataFrame) -> DataFrame:
    """The greatest four-digit year folder linked from the root page, with its URL."""
    links = listing_links(root_page(pages))
    years = links.where(F.col("href").rlike(r"^[0-9]{4}/\z")).select(
        "url", F.substring("href", 1, 4).cast("int").alias("ano")
    )
    best = years.groupBy("url").agg(F.max("ano").alias("ano"))
    return best.select("ano", F.concat(F.col("url"), F.col("ano").cast("string"), F.lit("/")).alias("year_url"))


def archive_links(pages: DataFrame) -> DataFrame:
    """Every ``.zip`` link of the year pages ``<root url><year>/``: url of the page, ano, position, href."""
    root = root_url(pages)
    rest = F.substring(F.col("url"), F.length(root) + 1, 1 << 20)
    year_pages = pages.where(F.col("url").startswith(root) & rest.rlike(r"^[0-9]{4}/\z"))
    year = F.substring(F.col("url"), -5, 4).alias("ano")
    return listing_links(year_pages).where(F.col("href").endswith(".zip")).select("url", year, "position", "href")


def archives_to_fetch(pages: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Each published archive with the number of landed files that came from it.

    The archive itself, its extracted file and its member of the same name
    count, in the folder of its year and quarter; text is compared exactly. An
    archive with none is still to be fetched (``baixar``). Archives that no page
    lists give no row, and a link that a page repeats gives one.
    """
    landed = ledger_files.groupBy(
        F.col("year_folder").alias("ano"),
        F.col("quarter_folder").alias("trimestre"),
        F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("_stem"),
    ).agg(F.count(F.lit(1)).alias("_landed"))
    published = archive_links(pages).select("url", "ano", "href").distinct().select(
        "ano",
        F.substring("href", 1, 2).alias("trimestre"),
        F.col("href").alias("file_name"),
        F.concat("url", "href").alias("url"),
        F.regexp_replace("href", r"\.zip\z", "").alias("_stem"),
    )
    count = F.coalesce("_landed", F.lit(0)).cast("long")
    return published.join(landed, ["ano", "trimestre", "_stem"], "left").select(
        "ano", "trimestre", "file_name", "url", count.alias("arquivos"), (count == 0).alias("baixar")
    )


def latest_archives(pages: DataFrame, n: int = 3, max_years_back: int = MAX_YEARS_BACK) -> DataFrame:
    """Manifest of the newest ``n`` archive links, newest year first, last link first.

    Year pages are the pages at ``<root url><year>/`` for the newest year and at
    most ``max_years_back`` years before it; years without a page are skipped.
    """
    newest = latest_year(pages).agg(F.max("ano")).scalar()
    year = F.col("ano").cast("int")
    archives = archive_links(pages).where((year <= newest) & (year >= newest - max_years_back))
    manifest = archives.select(
        F.concat(F.col("url"), F.col("href")).alias("url"),
        "ano",
        F.substring("href", 1, 2).alias("trimestre"),
        F.col("href").alias("file_name"),
        year.alias("_year"),
        F.col("position").alias("_link_pos"),
    )
    order = [F.col("_year").desc(), F.col("_link_pos").desc()]
    return top_k(manifest, order, n, rank_col="position").select("position", "url", "ano", "trimestre", "file_name")
