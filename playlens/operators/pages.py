"""Extract user ids from saved community pages: directory, group, member and profile pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import markup
from playlens.functions.text import parse_unsigned_int
from playlens.operators.ledgers import parse_line_keys
from playlens.operators.relational import (
    keep_last,
    join_lookup,
    repartition_for_fan_out,
)

# CSS classes for directory rows, their group links, and pagination links.
GROUP_ROW_CLASS = "memberRow"
GROUP_LINK_CLASS = "linkStandard"
PAGER_LINK_CLASS = "pagelink"

_PAGES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class SiteConfig:
    """The community site's base URL and the profile XML element that holds the numeric id."""

    host: str = "http://community.example"
    id_element: str = "accountID64"

    @property
    def numeric_prefix(self) -> str:
        return f"{self.host}/profiles/"

    @property
    def vanity_prefix(self) -> str:
        return f"{self.host}/id/"


def _extract_from_latest_pages(
    pages: DataFrame, page_kind: str, extract_expr: Column
) -> DataFrame:
    """Return ``extract_expr`` for the latest saved ``html`` per ``url`` of one kind, without shuffling the HTML."""
    fetched = pages.filter(
        (F.col("page_kind") == page_kind) & F.col("html").isNotNull()
    )
    return keep_last(
        fetched.select("url", "fetch_id", extract_expr), ["url"], "fetch_id"
    ).drop("fetch_id")


def extract_group_urls(pages: DataFrame) -> DataFrame:
    """Extract the group URL from each row of each directory page."""
    group_rows = markup.div_contents("html", GROUP_ROW_CLASS)
    links = F.transform(
        group_rows, lambda row: F.get(markup.anchor_hrefs(row, GROUP_LINK_CLASS), 0)
    )
    exploded = _extract_from_latest_pages(
        pages, "group_list", links.alias("links")
    ).selectExpr("url", "posexplode(links) AS (place, link)")
    return exploded.selectExpr(
        "url AS list_url", "place + 1 AS row_no", "link AS group_url"
    ).dropna()


def extract_page_counts(pages: DataFrame) -> DataFrame:
    """Extract each group's member page count from its last pagination link."""
    last_link = F.try_element_at(
        markup.anchor_tags("html", PAGER_LINK_CLASS), F.lit(-1)
    )
    page_count = parse_unsigned_int(
        F.regexp_extract(F.get(markup.anchor_hrefs(last_link), 0), r"(?s)\?p=(.*)", 1)
    )
    return (
        _extract_from_latest_pages(pages, "group", page_count.alias("pages"))
        .filter("pages > 0")
        .withColumnRenamed("url", "group_url")
    )


def build_page_frontier(pages: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """List every group's member pages, with a ``done`` flag for those recorded in the ledger."""
    # Split large page ranges into chunks first to distribute them across tasks.
    chunks = extract_page_counts(pages).selectExpr(
        "*", f"explode(sequence(0, pages - 1, {_PAGES_PER_CHUNK})) AS start"
    )
    page_numbers = repartition_for_fan_out(chunks, "group_url", "start").selectExpr(
        "group_url",
        f"explode(sequence(start, least(start + {_PAGES_PER_CHUNK}, pages) - 1)) AS page_no",
    )
    completed = (
        parse_line_keys(ledger_lines, "page_url")
        .distinct()
        .withColumn("done", F.lit(True))
    )
    frontier = page_numbers.selectExpr(
        "*", "concat(group_url, '?p=', page_no) AS page_url"
    )
    return frontier.join(completed, "page_url", "left").selectExpr(
        "group_url", "page_no", "page_url", "done IS NOT NULL AS done"
    )


def parse_member_pages(pages: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Return each saved member page's ``url`` and the ``hrefs`` of its profile links."""
    hrefs = markup.anchor_hrefs(
        "html", prefixes=(site.numeric_prefix, site.vanity_prefix)
    )
    return _extract_from_latest_pages(pages, "members", hrefs.alias("hrefs"))


def get_listed_member_pages(
    pages: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Filter :func:`parse_member_pages` to pages within the page range of a group listed in the directory."""
    listed_groups = extract_page_counts(pages).join(
        extract_group_urls(pages).select("group_url").distinct(),
        "group_url",
        "left_semi",
    )
    url_pattern = r"(?s)\A(.*)\?p=(0|[1-9][0-9]*)\z"
    member_pages = parse_member_pages(pages, site).withColumns(
        {
            "group_url": F.regexp_extract("url", url_pattern, 1),
            "page_no": parse_unsigned_int(F.regexp_extract("url", url_pattern, 2)),
        }
    )
    return (
        join_lookup(member_pages, listed_groups, "group_url")
        .filter("page_no < pages")
        .select("url", "hrefs")
    )


def member_links(
    member_pages: DataFrame,
    site: SiteConfig = SiteConfig(),
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Explode the output of :func:`parse_member_pages` to one row per link.

    With ``keep_empty_pages``, a page without links yields one row with null link columns.
    """
    explode_fn = F.posexplode_outer if keep_empty_pages else F.posexplode
    is_numeric = F.col("href").startswith(site.numeric_prefix)
    numeric_id = F.expr(
        f"substring_index(substr(href, {len(site.numeric_prefix) + 1}), '/', 1)"
    )
    return member_pages.select(
        "url", explode_fn("hrefs").alias("place", "href")
    ).select(
        F.expr("url AS page_url"),
        F.expr("place + 1 AS link_no"),
        "href",
        F.when(is_numeric, "numeric").when(~is_numeric, "vanity").alias("link_kind"),
        F.when(is_numeric, numeric_id).alias("user_id"),
    )


def extract_profile_ids(pages: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Extract the numeric id from each saved profile document, or an empty string if it has none."""
    pattern = markup.literal(f"<{site.id_element}>") + "([0-9]+)"
    return _extract_from_latest_pages(
        pages, "profile", F.regexp_extract("html", pattern, 1).alias("user_id")
    )


def resolve_members(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each vanity link to the id in its profile document, or an empty string if there is none."""
    profile_ids = profiles.selectExpr("url AS profile_url", "user_id AS profile_id")
    resolved = join_lookup(
        links.selectExpr("*", "concat(href, '?xml=1') AS profile_url"),
        profile_ids,
        "profile_url",
        "left",
    )
    return resolved.selectExpr(
        "page_url", "link_no", "href", "coalesce(user_id, profile_id, '') AS user_id"
    )
