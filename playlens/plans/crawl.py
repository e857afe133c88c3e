"""Plans for processing crawled pages, ID lists, ledgers and friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.jobs import users
from playlens.operators import friends, ledgers, libraries, pages
from playlens.operators.pages import SiteConfig
from playlens.plans.inputs import (
    Inputs,
    collect_and_read_libraries,
    import_lines,
    resolve_work_folder,
)
from playlens.sources.store import open_text_store

_STORED_USER = ["user_id", "line_no", "game_count", "status"]


def group_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract group URLs from the saved directory pages."""
    return pages.extract_group_urls(Inputs(spark, data_dir).table("community_pages"))


def group_page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's member pages with their crawl completion status."""
    inputs = Inputs(spark, data_dir)
    return pages.build_page_frontier(
        inputs.table("community_pages"), inputs.ledger("pages")
    )


def member_links(
    spark: SparkSession, data_dir: str, host: str = SiteConfig.host
) -> DataFrame:
    """Extract numeric and vanity profile links from the saved member pages."""
    site = SiteConfig(host)
    return pages.member_links(
        pages.parse_member_pages(
            Inputs(spark, data_dir).table("community_pages"), site
        ),
        site,
    )


def profile_ids(
    spark: SparkSession, data_dir: str, id_element: str = SiteConfig.id_element
) -> DataFrame:
    """Extract the user ID from each saved profile document."""
    return pages.extract_profile_ids(
        Inputs(spark, data_dir).table("community_pages"),
        SiteConfig(id_element=id_element),
    )


def harvest_member_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    host: str = SiteConfig.host,
    id_element: str = SiteConfig.id_element,
) -> DataFrame:
    """Extract member IDs from pending pages and append them to an ID list."""
    inputs = Inputs(spark, data_dir)
    crawl = users.UserCrawl.under(resolve_work_folder(spark, work_dir))
    import_lines(inputs.ledger("pages"), crawl.page_ledger)
    saved_pages = inputs.table("community_pages")
    site = SiteConfig(host, id_element)
    return users.harvest_member_ids(
        saved_pages, crawl.id_list, crawl.page_ledger, crawl.member_links, site
    )


def collect_user_libraries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store one library record for each pending user in the ID list."""
    library_records = collect_and_read_libraries(
        Inputs(spark, data_dir), resolve_work_folder(spark, work_dir)
    )
    return libraries.with_status(library_records).select(*_STORED_USER)


def collect_from_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    host: str = SiteConfig.host,
    id_element: str = SiteConfig.id_element,
) -> DataFrame:
    """Run the full user crawl and tag each stored user with their source: the ID list, member pages or both."""
    inputs = Inputs(spark, data_dir)
    crawl = users.UserCrawl.under(resolve_work_folder(spark, work_dir))
    import_lines(inputs.table("user_id_lines"), crawl.id_list)
    import_lines(inputs.ledger("pages"), crawl.page_ledger)
    import_lines(inputs.ledger("users"), crawl.user_ledger)
    saved_pages = inputs.table("community_pages")
    site = SiteConfig(host, id_element)
    links, library_records = users.collect_from_pages(
        saved_pages, inputs.table("library_lines"), crawl, site
    )

    ids_from_list = ledgers.parse_line_keys(
        inputs.table("user_id_lines"), "user_id"
    ).withColumn("listed", F.lit(True))
    ids_from_pages = ledgers.parse_line_keys(
        links.selectExpr("user_id AS raw_line"), "user_id"
    )
    all_ids = ids_from_list.unionByName(
        ids_from_pages.withColumn("listed", F.lit(False))
    )
    source_expr = "CASE WHEN every(listed) THEN 'list' WHEN some(listed) THEN 'both' ELSE 'pages' END AS found_in"
    user_sources = all_ids.groupBy("user_id").agg(F.expr(source_expr))
    return (
        libraries.with_status(library_records)
        .select(*_STORED_USER)
        .join(user_sources, "user_id", "left")
    )


def pending_crawl_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the user and app IDs still to be fetched, and write each set to its own text queue."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)

    def queue_pending(
        ledger_name: str, ledger_folder: str, requested_keys: DataFrame
    ) -> DataFrame:
        ledger_path = import_lines(
            inputs.ledger(ledger_name), f"{folder}/{ledger_folder}"
        )
        pending_keys = users.queue_pending_keys(
            requested_keys, ledger_path, f"{folder}/pending_{ledger_name}"
        )
        return pending_keys.select(F.lit(ledger_name).alias("ledger"), "*")

    user_ids = open_text_store(
        spark, import_lines(inputs.table("user_id_lines"), f"{folder}/id_list")
    ).read()
    appids = inputs.table("app_list").selectExpr("string(appid) AS raw_line")
    return queue_pending("users", "user_ledger", user_ids).unionByName(
        queue_pending("apps", "app_ledger", appids)
    )


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the directed edges of the friend graph."""
    return friends.extract_friend_edges(Inputs(spark, data_dir).table("friend_lists"))


def reachable_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find all users reachable from the requesting users in the friend graph and append them to an ID list."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    return users.discover_friends(
        inputs.table("friend_lists"), inputs.requesters(), f"{folder}/id_list"
    )
